-- Attempts, training time and skipped attempts per session, over the attempt table passed as {attempts}.
SELECT session_group,
       count(*) AS attempts,
       coalesce(sum(training_time), 0) AS training_time,
       count(leave_exercise) AS skips
FROM {attempts}
WHERE session_group IS NOT NULL OR :keep_null_key
GROUP BY session_group
