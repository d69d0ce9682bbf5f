-- Exact attempts, distinct sessions and patients per UTC day.
SELECT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS attempts,
       count(DISTINCT session_group) AS sessions, count(DISTINCT patient_id) AS patients
FROM exercise_results WHERE recorded_at IS NOT NULL GROUP BY 1
