-- Shared columns differing on some shared key (single, non-NULL keys), with counts.
WITH ke AS (SELECT session_group FROM features_expected WHERE session_group IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
ka AS (SELECT session_group FROM features_actual WHERE session_group IS NOT NULL GROUP BY 1 HAVING count(*) = 1),
p AS (
    SELECT e.session_group,
           e.patient_id AS e_patient_id, a.patient_id AS a_patient_id,
           e.patient_name AS e_patient_name, a.patient_name AS a_patient_name,
           e.patient_age AS e_patient_age, a.patient_age AS a_patient_age,
           e.therapy_name AS e_therapy_name, a.therapy_name AS a_therapy_name,
           e.session_number AS e_session_number, a.session_number AS a_session_number,
           e.leave_session AS e_leave_session, a.leave_session AS a_leave_session,
           e.session_is_nok AS e_session_is_nok, a.session_is_nok AS a_session_is_nok,
           e.pain AS e_pain, a.pain AS a_pain,
           e.fatigue AS e_fatigue, a.fatigue AS a_fatigue,
           e.quality AS e_quality, a.quality AS a_quality,
           e.quality_reason_movement_detection AS e_quality_reason_movement_detection, a.quality_reason_movement_detection AS a_quality_reason_movement_detection,
           e.quality_reason_my_self_personal AS e_quality_reason_my_self_personal, a.quality_reason_my_self_personal AS a_quality_reason_my_self_personal,
           e.quality_reason_other AS e_quality_reason_other, a.quality_reason_other AS a_quality_reason_other,
           e.quality_reason_exercises AS e_quality_reason_exercises, a.quality_reason_exercises AS a_quality_reason_exercises,
           e.quality_reason_tablet AS e_quality_reason_tablet, a.quality_reason_tablet AS a_quality_reason_tablet,
           e.quality_reason_tablet_and_or_motion_trackers AS e_quality_reason_tablet_and_or_motion_trackers, a.quality_reason_tablet_and_or_motion_trackers AS a_quality_reason_tablet_and_or_motion_trackers,
           e.quality_reason_easy_of_use AS e_quality_reason_easy_of_use, a.quality_reason_easy_of_use AS a_quality_reason_easy_of_use,
           e.quality_reason_session_speed AS e_quality_reason_session_speed, a.quality_reason_session_speed AS a_quality_reason_session_speed,
           e.leave_exercise_system_problem AS e_leave_exercise_system_problem, a.leave_exercise_system_problem AS a_leave_exercise_system_problem,
           e.leave_exercise_other AS e_leave_exercise_other, a.leave_exercise_other AS a_leave_exercise_other,
           e.leave_exercise_unable_perform AS e_leave_exercise_unable_perform, a.leave_exercise_unable_perform AS a_leave_exercise_unable_perform,
           e.leave_exercise_pain AS e_leave_exercise_pain, a.leave_exercise_pain AS a_leave_exercise_pain,
           e.leave_exercise_tired AS e_leave_exercise_tired, a.leave_exercise_tired AS a_leave_exercise_tired,
           e.leave_exercise_technical_issues AS e_leave_exercise_technical_issues, a.leave_exercise_technical_issues AS a_leave_exercise_technical_issues,
           e.leave_exercise_difficulty AS e_leave_exercise_difficulty, a.leave_exercise_difficulty AS a_leave_exercise_difficulty,
           e.prescribed_repeats AS e_prescribed_repeats, a.prescribed_repeats AS a_prescribed_repeats,
           e.training_time AS e_training_time, a.training_time AS a_training_time,
           e.perc_correct_repeats AS e_perc_correct_repeats, a.perc_correct_repeats AS a_perc_correct_repeats,
           e.number_exercises AS e_number_exercises, a.number_exercises AS a_number_exercises,
           e.number_of_distinct_exercises AS e_number_of_distinct_exercises, a.number_of_distinct_exercises AS a_number_of_distinct_exercises,
           e.exercise_with_most_incorrect AS e_exercise_with_most_incorrect, a.exercise_with_most_incorrect AS a_exercise_with_most_incorrect,
           e.first_exercise_skipped AS e_first_exercise_skipped, a.first_exercise_skipped AS a_first_exercise_skipped
    FROM features_expected e JOIN features_actual a ON e.session_group = a.session_group
    WHERE e.session_group IN (SELECT session_group FROM ke) AND a.session_group IN (SELECT session_group FROM ka)
)
SELECT column_name, differing_rows FROM (
SELECT 'patient_id' AS column_name, count(*) FILTER (WHERE e_patient_id IS DISTINCT FROM a_patient_id) AS differing_rows FROM p
UNION ALL SELECT 'patient_name' AS column_name, count(*) FILTER (WHERE e_patient_name IS DISTINCT FROM a_patient_name) AS differing_rows FROM p
UNION ALL SELECT 'patient_age' AS column_name, count(*) FILTER (WHERE e_patient_age IS DISTINCT FROM a_patient_age) AS differing_rows FROM p
UNION ALL SELECT 'therapy_name' AS column_name, count(*) FILTER (WHERE e_therapy_name IS DISTINCT FROM a_therapy_name) AS differing_rows FROM p
UNION ALL SELECT 'session_number' AS column_name, count(*) FILTER (WHERE e_session_number IS DISTINCT FROM a_session_number) AS differing_rows FROM p
UNION ALL SELECT 'leave_session' AS column_name, count(*) FILTER (WHERE e_leave_session IS DISTINCT FROM a_leave_session) AS differing_rows FROM p
UNION ALL SELECT 'session_is_nok' AS column_name, count(*) FILTER (WHERE e_session_is_nok IS DISTINCT FROM a_session_is_nok) AS differing_rows FROM p
UNION ALL SELECT 'pain' AS column_name, count(*) FILTER (WHERE e_pain IS DISTINCT FROM a_pain) AS differing_rows FROM p
UNION ALL SELECT 'fatigue' AS column_name, count(*) FILTER (WHERE e_fatigue IS DISTINCT FROM a_fatigue) AS differing_rows FROM p
UNION ALL SELECT 'quality' AS column_name, count(*) FILTER (WHERE e_quality IS DISTINCT FROM a_quality) AS differing_rows FROM p
UNION ALL SELECT 'quality_reason_movement_detection' AS column_name, count(*) FILTER (WHERE e_quality_reason_movement_detection IS DISTINCT FROM a_quality_reason_movement_detection) AS differing_rows FROM p
UNION ALL SELECT 'quality_reason_my_self_personal' AS column_name, count(*) FILTER (WHERE e_quality_reason_my_self_personal IS DISTINCT FROM a_quality_reason_my_self_personal) AS differing_rows FROM p
UNION ALL SELECT 'quality_reason_other' AS column_name, count(*) FILTER (WHERE e_quality_reason_other IS DISTINCT FROM a_quality_reason_other) AS differing_rows FROM p
UNION ALL SELECT 'quality_reason_exercises' AS column_name, count(*) FILTER (WHERE e_quality_reason_exercises IS DISTINCT FROM a_quality_reason_exercises) AS differing_rows FROM p
UNION ALL SELECT 'quality_reason_tablet' AS column_name, count(*) FILTER (WHERE e_quality_reason_tablet IS DISTINCT FROM a_quality_reason_tablet) AS differing_rows FROM p
UNION ALL SELECT 'quality_reason_tablet_and_or_motion_trackers' AS column_name, count(*) FILTER (WHERE e_quality_reason_tablet_and_or_motion_trackers IS DISTINCT FROM a_quality_reason_tablet_and_or_motion_trackers) AS differing_rows FROM p
UNION ALL SELECT 'quality_reason_easy_of_use' AS column_name, count(*) FILTER (WHERE e_quality_reason_easy_of_use IS DISTINCT FROM a_quality_reason_easy_of_use) AS differing_rows FROM p
UNION ALL SELECT 'quality_reason_session_speed' AS column_name, count(*) FILTER (WHERE e_quality_reason_session_speed IS DISTINCT FROM a_quality_reason_session_speed) AS differing_rows FROM p
UNION ALL SELECT 'leave_exercise_system_problem' AS column_name, count(*) FILTER (WHERE e_leave_exercise_system_problem IS DISTINCT FROM a_leave_exercise_system_problem) AS differing_rows FROM p
UNION ALL SELECT 'leave_exercise_other' AS column_name, count(*) FILTER (WHERE e_leave_exercise_other IS DISTINCT FROM a_leave_exercise_other) AS differing_rows FROM p
UNION ALL SELECT 'leave_exercise_unable_perform' AS column_name, count(*) FILTER (WHERE e_leave_exercise_unable_perform IS DISTINCT FROM a_leave_exercise_unable_perform) AS differing_rows FROM p
UNION ALL SELECT 'leave_exercise_pain' AS column_name, count(*) FILTER (WHERE e_leave_exercise_pain IS DISTINCT FROM a_leave_exercise_pain) AS differing_rows FROM p
UNION ALL SELECT 'leave_exercise_tired' AS column_name, count(*) FILTER (WHERE e_leave_exercise_tired IS DISTINCT FROM a_leave_exercise_tired) AS differing_rows FROM p
UNION ALL SELECT 'leave_exercise_technical_issues' AS column_name, count(*) FILTER (WHERE e_leave_exercise_technical_issues IS DISTINCT FROM a_leave_exercise_technical_issues) AS differing_rows FROM p
UNION ALL SELECT 'leave_exercise_difficulty' AS column_name, count(*) FILTER (WHERE e_leave_exercise_difficulty IS DISTINCT FROM a_leave_exercise_difficulty) AS differing_rows FROM p
UNION ALL SELECT 'prescribed_repeats' AS column_name, count(*) FILTER (WHERE e_prescribed_repeats IS DISTINCT FROM a_prescribed_repeats) AS differing_rows FROM p
UNION ALL SELECT 'training_time' AS column_name, count(*) FILTER (WHERE e_training_time IS DISTINCT FROM a_training_time) AS differing_rows FROM p
UNION ALL SELECT 'perc_correct_repeats' AS column_name, count(*) FILTER (WHERE CASE WHEN isnan(e_perc_correct_repeats) THEN NULL ELSE e_perc_correct_repeats END IS DISTINCT FROM CASE WHEN isnan(a_perc_correct_repeats) THEN NULL ELSE a_perc_correct_repeats END) AS differing_rows FROM p
UNION ALL SELECT 'number_exercises' AS column_name, count(*) FILTER (WHERE e_number_exercises IS DISTINCT FROM a_number_exercises) AS differing_rows FROM p
UNION ALL SELECT 'number_of_distinct_exercises' AS column_name, count(*) FILTER (WHERE e_number_of_distinct_exercises IS DISTINCT FROM a_number_of_distinct_exercises) AS differing_rows FROM p
UNION ALL SELECT 'exercise_with_most_incorrect' AS column_name, count(*) FILTER (WHERE e_exercise_with_most_incorrect IS DISTINCT FROM a_exercise_with_most_incorrect) AS differing_rows FROM p
UNION ALL SELECT 'first_exercise_skipped' AS column_name, count(*) FILTER (WHERE e_first_exercise_skipped IS DISTINCT FROM a_first_exercise_skipped) AS differing_rows FROM p
) WHERE differing_rows > 0
