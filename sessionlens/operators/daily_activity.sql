-- Attempts, distinct sessions and patients, training time and skips per UTC day.
SELECT CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS attempts,
       count(DISTINCT session_group) AS sessions, count(DISTINCT patient_id) AS patients,
       CAST(coalesce(sum(training_time), 0) AS BIGINT) AS training_time, count(leave_exercise) AS skips
FROM exercise_results WHERE recorded_at IS NOT NULL GROUP BY 1
