-- The ten exercise names with the most wrong repetitions; ties by name.
WITH t AS (
    SELECT exercise_name, CAST(coalesce(sum(wrong_repeats), 0) AS BIGINT) AS wrong_repeats
    FROM exercise_results WHERE exercise_name IS NOT NULL GROUP BY exercise_name
)
SELECT CAST(row_number() OVER (ORDER BY wrong_repeats DESC, exercise_name ASC) AS INTEGER) AS rank, exercise_name, wrong_repeats
FROM t ORDER BY wrong_repeats DESC, exercise_name ASC LIMIT 10
