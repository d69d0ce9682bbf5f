-- Largest wrong-repetition total per session and the exercise holding it.
WITH t AS (
    SELECT session_group, exercise_name, sum(wrong_repeats) AS total
    FROM exercise_results GROUP BY session_group, exercise_name
),
r AS (
    SELECT session_group, exercise_name, max(total) OVER (PARTITION BY session_group) AS m,
           row_number() OVER (PARTITION BY session_group ORDER BY total DESC NULLS LAST, exercise_name ASC NULLS LAST) AS rn
    FROM t
)
SELECT session_group, CAST(m AS BIGINT) AS max_total_wrong_repeats,
       CASE WHEN m = 0 THEN 'None' ELSE exercise_name END AS exercise_with_most_incorrect
FROM r WHERE rn = 1
