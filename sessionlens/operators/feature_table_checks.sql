-- Feature rows and the checks they fail.
WITH k AS (
    SELECT session_group, count(*) AS n FROM features_expected WHERE session_group IS NOT NULL GROUP BY 1
),
f AS (
    SELECT e.*, k.n FROM features_expected e LEFT JOIN k ON e.session_group = k.session_group
)
SELECT session_group, 'null_key' AS check_name FROM f WHERE session_group IS NULL
UNION ALL SELECT session_group, 'repeated_key' FROM f WHERE n >= 2
UNION ALL SELECT session_group, 'reasons_exceed_exercises' FROM f WHERE leave_exercise_system_problem + leave_exercise_other + leave_exercise_unable_perform + leave_exercise_pain + leave_exercise_tired + leave_exercise_technical_issues + leave_exercise_difficulty > number_exercises
UNION ALL SELECT session_group, 'distinct_exceeds_exercises' FROM f WHERE number_of_distinct_exercises > number_exercises
UNION ALL SELECT session_group, 'negative_value' FROM f WHERE leave_exercise_system_problem < 0 OR leave_exercise_other < 0 OR leave_exercise_unable_perform < 0 OR leave_exercise_pain < 0 OR leave_exercise_tired < 0 OR leave_exercise_technical_issues < 0 OR leave_exercise_difficulty < 0 OR prescribed_repeats < 0 OR training_time < 0 OR number_exercises < 0 OR number_of_distinct_exercises < 0
UNION ALL SELECT session_group, 'ratio_nan' FROM f WHERE isnan(perc_correct_repeats)
