-- Each patient's row with the largest session number; ties by key (NULL last), then whole row.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id
           ORDER BY session_number DESC, session_group ASC NULLS LAST, session_group ASC NULLS FIRST, patient_id ASC NULLS FIRST, patient_name ASC NULLS FIRST, patient_age ASC NULLS FIRST, therapy_name ASC NULLS FIRST, session_number ASC NULLS FIRST, leave_session ASC NULLS FIRST, session_is_nok ASC NULLS FIRST, pain ASC NULLS FIRST, fatigue ASC NULLS FIRST, quality ASC NULLS FIRST, quality_reason_movement_detection ASC NULLS FIRST, quality_reason_my_self_personal ASC NULLS FIRST, quality_reason_other ASC NULLS FIRST, quality_reason_exercises ASC NULLS FIRST, quality_reason_tablet ASC NULLS FIRST, quality_reason_tablet_and_or_motion_trackers ASC NULLS FIRST, quality_reason_easy_of_use ASC NULLS FIRST, quality_reason_session_speed ASC NULLS FIRST, leave_exercise_system_problem ASC NULLS FIRST, leave_exercise_other ASC NULLS FIRST, leave_exercise_unable_perform ASC NULLS FIRST, leave_exercise_pain ASC NULLS FIRST, leave_exercise_tired ASC NULLS FIRST, leave_exercise_technical_issues ASC NULLS FIRST, leave_exercise_difficulty ASC NULLS FIRST, prescribed_repeats ASC NULLS FIRST, training_time ASC NULLS FIRST, perc_correct_repeats ASC NULLS FIRST, number_exercises ASC NULLS FIRST, number_of_distinct_exercises ASC NULLS FIRST, exercise_with_most_incorrect ASC NULLS FIRST, first_exercise_skipped ASC NULLS FIRST) AS rn
    FROM features_expected WHERE patient_id IS NOT NULL AND session_number IS NOT NULL
)
SELECT session_group, patient_id, patient_name, patient_age, therapy_name, session_number, leave_session, session_is_nok, pain, fatigue, quality, quality_reason_movement_detection, quality_reason_my_self_personal, quality_reason_other, quality_reason_exercises, quality_reason_tablet, quality_reason_tablet_and_or_motion_trackers, quality_reason_easy_of_use, quality_reason_session_speed, leave_exercise_system_problem, leave_exercise_other, leave_exercise_unable_perform, leave_exercise_pain, leave_exercise_tired, leave_exercise_technical_issues, leave_exercise_difficulty, prescribed_repeats, training_time, perc_correct_repeats, number_exercises, number_of_distinct_exercises, exercise_with_most_incorrect, first_exercise_skipped FROM r WHERE rn = 1
