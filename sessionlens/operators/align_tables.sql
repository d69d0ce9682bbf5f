-- Expected and actual values side by side for keys that are non-NULL and occur once in each run.
WITH ke AS (SELECT session_group FROM features_expected WHERE session_group IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
ka AS (SELECT session_group FROM features_actual WHERE session_group IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
SELECT e.session_group,
       e.patient_id AS expected_patient_id,
       e.patient_name AS expected_patient_name,
       e.patient_age AS expected_patient_age,
       e.therapy_name AS expected_therapy_name,
       e.session_number AS expected_session_number,
       e.leave_session AS expected_leave_session,
       e.session_is_nok AS expected_session_is_nok,
       e.pain AS expected_pain,
       e.fatigue AS expected_fatigue,
       e.quality AS expected_quality,
       e.quality_reason_movement_detection AS expected_quality_reason_movement_detection,
       e.quality_reason_my_self_personal AS expected_quality_reason_my_self_personal,
       e.quality_reason_other AS expected_quality_reason_other,
       e.quality_reason_exercises AS expected_quality_reason_exercises,
       e.quality_reason_tablet AS expected_quality_reason_tablet,
       e.quality_reason_tablet_and_or_motion_trackers AS expected_quality_reason_tablet_and_or_motion_trackers,
       e.quality_reason_easy_of_use AS expected_quality_reason_easy_of_use,
       e.quality_reason_session_speed AS expected_quality_reason_session_speed,
       e.leave_exercise_system_problem AS expected_leave_exercise_system_problem,
       e.leave_exercise_other AS expected_leave_exercise_other,
       e.leave_exercise_unable_perform AS expected_leave_exercise_unable_perform,
       e.leave_exercise_pain AS expected_leave_exercise_pain,
       e.leave_exercise_tired AS expected_leave_exercise_tired,
       e.leave_exercise_technical_issues AS expected_leave_exercise_technical_issues,
       e.leave_exercise_difficulty AS expected_leave_exercise_difficulty,
       e.prescribed_repeats AS expected_prescribed_repeats,
       e.training_time AS expected_training_time,
       e.perc_correct_repeats AS expected_perc_correct_repeats,
       e.number_exercises AS expected_number_exercises,
       e.number_of_distinct_exercises AS expected_number_of_distinct_exercises,
       e.exercise_with_most_incorrect AS expected_exercise_with_most_incorrect,
       e.first_exercise_skipped AS expected_first_exercise_skipped,
       a.patient_id AS actual_patient_id,
       a.patient_name AS actual_patient_name,
       a.patient_age AS actual_patient_age,
       a.therapy_name AS actual_therapy_name,
       a.session_number AS actual_session_number,
       a.leave_session AS actual_leave_session,
       a.session_is_nok AS actual_session_is_nok,
       a.pain AS actual_pain,
       a.fatigue AS actual_fatigue,
       a.quality AS actual_quality,
       a.quality_reason_movement_detection AS actual_quality_reason_movement_detection,
       a.quality_reason_my_self_personal AS actual_quality_reason_my_self_personal,
       a.quality_reason_other AS actual_quality_reason_other,
       a.quality_reason_exercises AS actual_quality_reason_exercises,
       a.quality_reason_tablet AS actual_quality_reason_tablet,
       a.quality_reason_tablet_and_or_motion_trackers AS actual_quality_reason_tablet_and_or_motion_trackers,
       a.quality_reason_easy_of_use AS actual_quality_reason_easy_of_use,
       a.quality_reason_session_speed AS actual_quality_reason_session_speed,
       a.leave_exercise_system_problem AS actual_leave_exercise_system_problem,
       a.leave_exercise_other AS actual_leave_exercise_other,
       a.leave_exercise_unable_perform AS actual_leave_exercise_unable_perform,
       a.leave_exercise_pain AS actual_leave_exercise_pain,
       a.leave_exercise_tired AS actual_leave_exercise_tired,
       a.leave_exercise_technical_issues AS actual_leave_exercise_technical_issues,
       a.leave_exercise_difficulty AS actual_leave_exercise_difficulty,
       a.prescribed_repeats AS actual_prescribed_repeats,
       a.training_time AS actual_training_time,
       a.perc_correct_repeats AS actual_perc_correct_repeats,
       a.number_exercises AS actual_number_exercises,
       a.number_of_distinct_exercises AS actual_number_of_distinct_exercises,
       a.exercise_with_most_incorrect AS actual_exercise_with_most_incorrect,
       a.first_exercise_skipped AS actual_first_exercise_skipped
FROM features_expected e JOIN features_actual a ON e.session_group = a.session_group
WHERE e.session_group IN (SELECT session_group FROM ke) AND a.session_group IN (SELECT session_group FROM ka)
