-- Distinct non-NULL exercise names per session.
SELECT session_group, count(DISTINCT exercise_name) AS number_of_distinct_exercises
FROM exercise_results GROUP BY session_group
