-- Attempts per session left for each known reason, exact text.
SELECT session_group,
       count(*) FILTER (WHERE leave_exercise = 'system_problem') AS leave_exercise_system_problem,
       count(*) FILTER (WHERE leave_exercise = 'other') AS leave_exercise_other,
       count(*) FILTER (WHERE leave_exercise = 'unable_perform') AS leave_exercise_unable_perform,
       count(*) FILTER (WHERE leave_exercise = 'pain') AS leave_exercise_pain,
       count(*) FILTER (WHERE leave_exercise = 'tired') AS leave_exercise_tired,
       count(*) FILTER (WHERE leave_exercise = 'technical_issues') AS leave_exercise_technical_issues,
       count(*) FILTER (WHERE leave_exercise = 'difficulty') AS leave_exercise_difficulty
FROM exercise_results GROUP BY session_group
