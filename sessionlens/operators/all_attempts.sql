-- Every attempt row with the declared columns.
SELECT session_group, patient_id, patient_name, patient_age, therapy_name, session_number, leave_session, session_is_nok, pain, fatigue, quality, quality_reason_movement_detection, quality_reason_my_self_personal, quality_reason_other, quality_reason_exercises, quality_reason_tablet, quality_reason_tablet_and_or_motion_trackers, quality_reason_easy_of_use, quality_reason_session_speed, session_exercise_result_id, exercise_name, exercise_order, prescribed_repeats, correct_repeats, wrong_repeats, training_time, leave_exercise, recorded_at FROM exercise_results
