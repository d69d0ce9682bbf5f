-- Attempts with any leave reason.
SELECT session_group, session_exercise_result_id, exercise_name, exercise_order, leave_exercise
FROM exercise_results WHERE leave_exercise IS NOT NULL
