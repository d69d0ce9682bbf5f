-- Exercises numbered per session by wrong repetitions; ties by name, NULL last.
WITH t AS (
    SELECT session_group, exercise_name, CAST(sum(wrong_repeats) AS BIGINT) AS total_wrong_repeats
    FROM exercise_results GROUP BY session_group, exercise_name
)
SELECT session_group, exercise_name, total_wrong_repeats,
       CAST(row_number() OVER (PARTITION BY session_group
            ORDER BY total_wrong_repeats DESC NULLS LAST, exercise_name ASC NULLS LAST) AS INTEGER) AS rank_incorrect
FROM t
