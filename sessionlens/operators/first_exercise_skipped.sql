-- Earliest skipped exercise per session with a skip; ties by name, NULL last.
WITH r AS (
    SELECT session_group, exercise_order, exercise_name,
           row_number() OVER (PARTITION BY session_group ORDER BY exercise_order ASC NULLS LAST, exercise_name ASC NULLS LAST) AS rn
    FROM exercise_results WHERE leave_exercise IS NOT NULL
)
SELECT session_group, exercise_order AS first_exercise_order, exercise_name AS first_exercise_skipped FROM r WHERE rn = 1
