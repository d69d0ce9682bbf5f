-- Keys repeated within either feature run and whether their rows are identical.
SELECT 'features_expected' AS table_name, session_group, count(*) AS rows, count(DISTINCT (session_group, patient_id, patient_name, patient_age, therapy_name, session_number, leave_session, session_is_nok, pain, fatigue, quality, quality_reason_movement_detection, quality_reason_my_self_personal, quality_reason_other, quality_reason_exercises, quality_reason_tablet, quality_reason_tablet_and_or_motion_trackers, quality_reason_easy_of_use, quality_reason_session_speed, leave_exercise_system_problem, leave_exercise_other, leave_exercise_unable_perform, leave_exercise_pain, leave_exercise_tired, leave_exercise_technical_issues, leave_exercise_difficulty, prescribed_repeats, training_time, perc_correct_repeats, number_exercises, number_of_distinct_exercises, exercise_with_most_incorrect, first_exercise_skipped)) = 1 AS identical
FROM features_expected GROUP BY session_group HAVING count(*) >= 2
UNION ALL
SELECT 'features_actual' AS table_name, session_group, count(*) AS rows, count(DISTINCT (session_group, patient_id, patient_name, patient_age, therapy_name, session_number, leave_session, session_is_nok, pain, fatigue, quality, quality_reason_movement_detection, quality_reason_my_self_personal, quality_reason_other, quality_reason_exercises, quality_reason_tablet, quality_reason_tablet_and_or_motion_trackers, quality_reason_easy_of_use, quality_reason_session_speed, leave_exercise_system_problem, leave_exercise_other, leave_exercise_unable_perform, leave_exercise_pain, leave_exercise_tired, leave_exercise_technical_issues, leave_exercise_difficulty, prescribed_repeats, training_time, perc_correct_repeats, number_exercises, number_of_distinct_exercises, exercise_with_most_incorrect, first_exercise_skipped)) = 1 AS identical
FROM features_actual GROUP BY session_group HAVING count(*) >= 2
