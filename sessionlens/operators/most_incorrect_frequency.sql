-- The ten names most often a session's most incorrect exercise; ties by name.
WITH t AS (
    SELECT exercise_with_most_incorrect AS exercise_name, count(*) AS sessions FROM features_expected
    WHERE exercise_with_most_incorrect IS NOT NULL AND exercise_with_most_incorrect <> 'None' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, exercise_name ASC) AS INTEGER) AS rank, exercise_name, sessions
FROM t ORDER BY sessions DESC, exercise_name ASC LIMIT 10
