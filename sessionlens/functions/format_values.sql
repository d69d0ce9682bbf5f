-- Every non-key feature value as prompt text.
SELECT session_group, 'patient_id' AS column_name, coalesce(patient_id, 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'patient_name' AS column_name, coalesce(patient_name, 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'patient_age' AS column_name, coalesce(CAST(patient_age AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'therapy_name' AS column_name, coalesce(therapy_name, 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'session_number' AS column_name, coalesce(CAST(session_number AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'leave_session' AS column_name, coalesce(leave_session, 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'session_is_nok' AS column_name, coalesce(CAST(session_is_nok AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'pain' AS column_name, coalesce(CAST(pain AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'fatigue' AS column_name, coalesce(CAST(fatigue AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'quality' AS column_name, coalesce(CAST(quality AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'quality_reason_movement_detection' AS column_name, coalesce(CAST(quality_reason_movement_detection AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'quality_reason_my_self_personal' AS column_name, coalesce(CAST(quality_reason_my_self_personal AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'quality_reason_other' AS column_name, coalesce(CAST(quality_reason_other AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'quality_reason_exercises' AS column_name, coalesce(CAST(quality_reason_exercises AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'quality_reason_tablet' AS column_name, coalesce(CAST(quality_reason_tablet AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'quality_reason_tablet_and_or_motion_trackers' AS column_name, coalesce(CAST(quality_reason_tablet_and_or_motion_trackers AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'quality_reason_easy_of_use' AS column_name, coalesce(CAST(quality_reason_easy_of_use AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'quality_reason_session_speed' AS column_name, coalesce(CAST(quality_reason_session_speed AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'leave_exercise_system_problem' AS column_name, coalesce(CAST(leave_exercise_system_problem AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'leave_exercise_other' AS column_name, coalesce(CAST(leave_exercise_other AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'leave_exercise_unable_perform' AS column_name, coalesce(CAST(leave_exercise_unable_perform AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'leave_exercise_pain' AS column_name, coalesce(CAST(leave_exercise_pain AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'leave_exercise_tired' AS column_name, coalesce(CAST(leave_exercise_tired AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'leave_exercise_technical_issues' AS column_name, coalesce(CAST(leave_exercise_technical_issues AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'leave_exercise_difficulty' AS column_name, coalesce(CAST(leave_exercise_difficulty AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'prescribed_repeats' AS column_name, coalesce(CAST(prescribed_repeats AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'training_time' AS column_name, coalesce(CAST(training_time AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'perc_correct_repeats' AS column_name, CASE WHEN perc_correct_repeats IS NULL THEN 'None' WHEN isnan(perc_correct_repeats) THEN 'nan' ELSE CAST(perc_correct_repeats AS VARCHAR) END AS value_text FROM features_expected
UNION ALL SELECT session_group, 'number_exercises' AS column_name, coalesce(CAST(number_exercises AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'number_of_distinct_exercises' AS column_name, coalesce(CAST(number_of_distinct_exercises AS VARCHAR), 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'exercise_with_most_incorrect' AS column_name, coalesce(exercise_with_most_incorrect, 'None') AS value_text FROM features_expected
UNION ALL SELECT session_group, 'first_exercise_skipped' AS column_name, coalesce(first_exercise_skipped, 'None') AS value_text FROM features_expected
