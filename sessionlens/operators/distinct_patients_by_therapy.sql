-- Exact distinct patients per therapy; sketch estimates are exact at this size.
SELECT therapy_name, count(DISTINCT patient_id) AS patients FROM exercise_results GROUP BY therapy_name
