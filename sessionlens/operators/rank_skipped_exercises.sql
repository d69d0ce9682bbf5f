-- Skipped attempts numbered per session by order, NULL last; ties by name, then id.
SELECT session_group, session_exercise_result_id, exercise_name, exercise_order,
       CAST(row_number() OVER (PARTITION BY session_group
            ORDER BY exercise_order ASC NULLS LAST, exercise_name ASC NULLS LAST, session_exercise_result_id ASC NULLS LAST) AS INTEGER) AS row_num
FROM exercise_results WHERE leave_exercise IS NOT NULL
