-- Skips per leave reason and exercise name, known reasons flagged.
SELECT leave_exercise, exercise_name, count(*) AS attempts,
       leave_exercise IN ('system_problem', 'other', 'unable_perform', 'pain', 'tired', 'technical_issues', 'difficulty') AS known_reason
FROM exercise_results WHERE leave_exercise IS NOT NULL GROUP BY leave_exercise, exercise_name
