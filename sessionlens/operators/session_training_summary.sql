-- Sums, accuracy ratio and attempts per session.
SELECT session_group,
       CAST(coalesce(sum(prescribed_repeats), 0) AS BIGINT) AS prescribed_repeats,
       CAST(coalesce(sum(training_time), 0) AS BIGINT) AS training_time,
       CAST(sum(correct_repeats) / nullif(sum(correct_repeats + wrong_repeats), 0) AS DOUBLE) AS perc_correct_repeats,
       count(*) AS number_exercises
FROM exercise_results GROUP BY session_group
