-- Wrong repetitions and attempts per session and exercise name.
SELECT session_group, exercise_name, CAST(sum(wrong_repeats) AS BIGINT) AS total_wrong_repeats, count(*) AS attempts
FROM exercise_results GROUP BY session_group, exercise_name
