-- Attempts, training time and skipped attempts per session (NULL key included).
SELECT session_group, count(*) AS attempts, CAST(coalesce(sum(training_time), 0) AS BIGINT) AS training_time,
       count(leave_exercise) AS skips
FROM exercise_results GROUP BY session_group
