-- Shared keys (non-NULL, once in each run) with both runs side by side; equal cells are NULL on both sides.
WITH ke AS (SELECT session_group FROM features_expected WHERE session_group IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
ka AS (SELECT session_group FROM features_actual WHERE session_group IS NOT NULL GROUP BY 1 HAVING count(*) = 1)
SELECT e.session_group,
       CASE WHEN e.patient_id IS DISTINCT FROM a.patient_id THEN e.patient_id END AS expected_patient_id,
       CASE WHEN e.patient_id IS DISTINCT FROM a.patient_id THEN a.patient_id END AS actual_patient_id,
       CASE WHEN e.patient_name IS DISTINCT FROM a.patient_name THEN e.patient_name END AS expected_patient_name,
       CASE WHEN e.patient_name IS DISTINCT FROM a.patient_name THEN a.patient_name END AS actual_patient_name,
       CASE WHEN e.patient_age IS DISTINCT FROM a.patient_age THEN e.patient_age END AS expected_patient_age,
       CASE WHEN e.patient_age IS DISTINCT FROM a.patient_age THEN a.patient_age END AS actual_patient_age,
       CASE WHEN e.therapy_name IS DISTINCT FROM a.therapy_name THEN e.therapy_name END AS expected_therapy_name,
       CASE WHEN e.therapy_name IS DISTINCT FROM a.therapy_name THEN a.therapy_name END AS actual_therapy_name,
       CASE WHEN e.session_number IS DISTINCT FROM a.session_number THEN e.session_number END AS expected_session_number,
       CASE WHEN e.session_number IS DISTINCT FROM a.session_number THEN a.session_number END AS actual_session_number,
       CASE WHEN e.leave_session IS DISTINCT FROM a.leave_session THEN e.leave_session END AS expected_leave_session,
       CASE WHEN e.leave_session IS DISTINCT FROM a.leave_session THEN a.leave_session END AS actual_leave_session,
       CASE WHEN e.session_is_nok IS DISTINCT FROM a.session_is_nok THEN e.session_is_nok END AS expected_session_is_nok,
       CASE WHEN e.session_is_nok IS DISTINCT FROM a.session_is_nok THEN a.session_is_nok END AS actual_session_is_nok,
       CASE WHEN e.pain IS DISTINCT FROM a.pain THEN e.pain END AS expected_pain,
       CASE WHEN e.pain IS DISTINCT FROM a.pain THEN a.pain END AS actual_pain,
       CASE WHEN e.fatigue IS DISTINCT FROM a.fatigue THEN e.fatigue END AS expected_fatigue,
       CASE WHEN e.fatigue IS DISTINCT FROM a.fatigue THEN a.fatigue END AS actual_fatigue,
       CASE WHEN e.quality IS DISTINCT FROM a.quality THEN e.quality END AS expected_quality,
       CASE WHEN e.quality IS DISTINCT FROM a.quality THEN a.quality END AS actual_quality,
       CASE WHEN e.quality_reason_movement_detection IS DISTINCT FROM a.quality_reason_movement_detection THEN e.quality_reason_movement_detection END AS expected_quality_reason_movement_detection,
       CASE WHEN e.quality_reason_movement_detection IS DISTINCT FROM a.quality_reason_movement_detection THEN a.quality_reason_movement_detection END AS actual_quality_reason_movement_detection,
       CASE WHEN e.quality_reason_my_self_personal IS DISTINCT FROM a.quality_reason_my_self_personal THEN e.quality_reason_my_self_personal END AS expected_quality_reason_my_self_personal,
       CASE WHEN e.quality_reason_my_self_personal IS DISTINCT FROM a.quality_reason_my_self_personal THEN a.quality_reason_my_self_personal END AS actual_quality_reason_my_self_personal,
       CASE WHEN e.quality_reason_other IS DISTINCT FROM a.quality_reason_other THEN e.quality_reason_other END AS expected_quality_reason_other,
       CASE WHEN e.quality_reason_other IS DISTINCT FROM a.quality_reason_other THEN a.quality_reason_other END AS actual_quality_reason_other,
       CASE WHEN e.quality_reason_exercises IS DISTINCT FROM a.quality_reason_exercises THEN e.quality_reason_exercises END AS expected_quality_reason_exercises,
       CASE WHEN e.quality_reason_exercises IS DISTINCT FROM a.quality_reason_exercises THEN a.quality_reason_exercises END AS actual_quality_reason_exercises,
       CASE WHEN e.quality_reason_tablet IS DISTINCT FROM a.quality_reason_tablet THEN e.quality_reason_tablet END AS expected_quality_reason_tablet,
       CASE WHEN e.quality_reason_tablet IS DISTINCT FROM a.quality_reason_tablet THEN a.quality_reason_tablet END AS actual_quality_reason_tablet,
       CASE WHEN e.quality_reason_tablet_and_or_motion_trackers IS DISTINCT FROM a.quality_reason_tablet_and_or_motion_trackers THEN e.quality_reason_tablet_and_or_motion_trackers END AS expected_quality_reason_tablet_and_or_motion_trackers,
       CASE WHEN e.quality_reason_tablet_and_or_motion_trackers IS DISTINCT FROM a.quality_reason_tablet_and_or_motion_trackers THEN a.quality_reason_tablet_and_or_motion_trackers END AS actual_quality_reason_tablet_and_or_motion_trackers,
       CASE WHEN e.quality_reason_easy_of_use IS DISTINCT FROM a.quality_reason_easy_of_use THEN e.quality_reason_easy_of_use END AS expected_quality_reason_easy_of_use,
       CASE WHEN e.quality_reason_easy_of_use IS DISTINCT FROM a.quality_reason_easy_of_use THEN a.quality_reason_easy_of_use END AS actual_quality_reason_easy_of_use,
       CASE WHEN e.quality_reason_session_speed IS DISTINCT FROM a.quality_reason_session_speed THEN e.quality_reason_session_speed END AS expected_quality_reason_session_speed,
       CASE WHEN e.quality_reason_session_speed IS DISTINCT FROM a.quality_reason_session_speed THEN a.quality_reason_session_speed END AS actual_quality_reason_session_speed,
       CASE WHEN e.leave_exercise_system_problem IS DISTINCT FROM a.leave_exercise_system_problem THEN e.leave_exercise_system_problem END AS expected_leave_exercise_system_problem,
       CASE WHEN e.leave_exercise_system_problem IS DISTINCT FROM a.leave_exercise_system_problem THEN a.leave_exercise_system_problem END AS actual_leave_exercise_system_problem,
       CASE WHEN e.leave_exercise_other IS DISTINCT FROM a.leave_exercise_other THEN e.leave_exercise_other END AS expected_leave_exercise_other,
       CASE WHEN e.leave_exercise_other IS DISTINCT FROM a.leave_exercise_other THEN a.leave_exercise_other END AS actual_leave_exercise_other,
       CASE WHEN e.leave_exercise_unable_perform IS DISTINCT FROM a.leave_exercise_unable_perform THEN e.leave_exercise_unable_perform END AS expected_leave_exercise_unable_perform,
       CASE WHEN e.leave_exercise_unable_perform IS DISTINCT FROM a.leave_exercise_unable_perform THEN a.leave_exercise_unable_perform END AS actual_leave_exercise_unable_perform,
       CASE WHEN e.leave_exercise_pain IS DISTINCT FROM a.leave_exercise_pain THEN e.leave_exercise_pain END AS expected_leave_exercise_pain,
       CASE WHEN e.leave_exercise_pain IS DISTINCT FROM a.leave_exercise_pain THEN a.leave_exercise_pain END AS actual_leave_exercise_pain,
       CASE WHEN e.leave_exercise_tired IS DISTINCT FROM a.leave_exercise_tired THEN e.leave_exercise_tired END AS expected_leave_exercise_tired,
       CASE WHEN e.leave_exercise_tired IS DISTINCT FROM a.leave_exercise_tired THEN a.leave_exercise_tired END AS actual_leave_exercise_tired,
       CASE WHEN e.leave_exercise_technical_issues IS DISTINCT FROM a.leave_exercise_technical_issues THEN e.leave_exercise_technical_issues END AS expected_leave_exercise_technical_issues,
       CASE WHEN e.leave_exercise_technical_issues IS DISTINCT FROM a.leave_exercise_technical_issues THEN a.leave_exercise_technical_issues END AS actual_leave_exercise_technical_issues,
       CASE WHEN e.leave_exercise_difficulty IS DISTINCT FROM a.leave_exercise_difficulty THEN e.leave_exercise_difficulty END AS expected_leave_exercise_difficulty,
       CASE WHEN e.leave_exercise_difficulty IS DISTINCT FROM a.leave_exercise_difficulty THEN a.leave_exercise_difficulty END AS actual_leave_exercise_difficulty,
       CASE WHEN e.prescribed_repeats IS DISTINCT FROM a.prescribed_repeats THEN e.prescribed_repeats END AS expected_prescribed_repeats,
       CASE WHEN e.prescribed_repeats IS DISTINCT FROM a.prescribed_repeats THEN a.prescribed_repeats END AS actual_prescribed_repeats,
       CASE WHEN e.training_time IS DISTINCT FROM a.training_time THEN e.training_time END AS expected_training_time,
       CASE WHEN e.training_time IS DISTINCT FROM a.training_time THEN a.training_time END AS actual_training_time,
       CASE WHEN CASE WHEN isnan(e.perc_correct_repeats) THEN NULL ELSE e.perc_correct_repeats END IS DISTINCT FROM CASE WHEN isnan(a.perc_correct_repeats) THEN NULL ELSE a.perc_correct_repeats END THEN CASE WHEN isnan(e.perc_correct_repeats) THEN NULL ELSE e.perc_correct_repeats END END AS expected_perc_correct_repeats,
       CASE WHEN CASE WHEN isnan(e.perc_correct_repeats) THEN NULL ELSE e.perc_correct_repeats END IS DISTINCT FROM CASE WHEN isnan(a.perc_correct_repeats) THEN NULL ELSE a.perc_correct_repeats END THEN CASE WHEN isnan(a.perc_correct_repeats) THEN NULL ELSE a.perc_correct_repeats END END AS actual_perc_correct_repeats,
       CASE WHEN e.number_exercises IS DISTINCT FROM a.number_exercises THEN e.number_exercises END AS expected_number_exercises,
       CASE WHEN e.number_exercises IS DISTINCT FROM a.number_exercises THEN a.number_exercises END AS actual_number_exercises,
       CASE WHEN e.number_of_distinct_exercises IS DISTINCT FROM a.number_of_distinct_exercises THEN e.number_of_distinct_exercises END AS expected_number_of_distinct_exercises,
       CASE WHEN e.number_of_distinct_exercises IS DISTINCT FROM a.number_of_distinct_exercises THEN a.number_of_distinct_exercises END AS actual_number_of_distinct_exercises,
       CASE WHEN e.exercise_with_most_incorrect IS DISTINCT FROM a.exercise_with_most_incorrect THEN e.exercise_with_most_incorrect END AS expected_exercise_with_most_incorrect,
       CASE WHEN e.exercise_with_most_incorrect IS DISTINCT FROM a.exercise_with_most_incorrect THEN a.exercise_with_most_incorrect END AS actual_exercise_with_most_incorrect,
       CASE WHEN e.first_exercise_skipped IS DISTINCT FROM a.first_exercise_skipped THEN e.first_exercise_skipped END AS expected_first_exercise_skipped,
       CASE WHEN e.first_exercise_skipped IS DISTINCT FROM a.first_exercise_skipped THEN a.first_exercise_skipped END AS actual_first_exercise_skipped
FROM features_expected e JOIN features_actual a ON e.session_group = a.session_group
WHERE e.session_group IN (SELECT session_group FROM ke) AND a.session_group IN (SELECT session_group FROM ka)
