-- Attempts, sessions, repeats, accuracy and skips per exercise name.
SELECT exercise_name, count(*) AS attempts, count(DISTINCT session_group) AS sessions,
       CAST(coalesce(sum(wrong_repeats), 0) AS BIGINT) AS wrong_repeats,
       CAST(coalesce(sum(correct_repeats), 0) AS BIGINT) AS correct_repeats,
       CAST(sum(correct_repeats) / nullif(sum(correct_repeats + wrong_repeats), 0) AS DOUBLE) AS accuracy,
       count(leave_exercise) AS skips
FROM exercise_results GROUP BY exercise_name
