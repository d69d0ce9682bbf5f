-- Whether two feature runs hold the same rows by key, with float tolerance.
WITH ke AS (SELECT session_group AS k, count(*) AS n FROM features_expected GROUP BY 1),
ka AS (SELECT session_group AS k, count(*) AS n FROM features_actual GROUP BY 1),
keys AS (
    SELECT coalesce(ke.k, ka.k) AS k, coalesce(ke.n, 0) AS ne, coalesce(ka.n, 0) AS na
    FROM ke FULL JOIN ka ON ke.k IS NOT DISTINCT FROM ka.k
),
changed AS (
    SELECT count(*) AS c
    FROM features_expected e
    JOIN features_actual a ON e.session_group IS NOT DISTINCT FROM a.session_group
    JOIN keys ON keys.k IS NOT DISTINCT FROM e.session_group
    WHERE keys.ne = 1 AND keys.na = 1 AND NOT (e.patient_id IS NOT DISTINCT FROM a.patient_id
      AND e.patient_name IS NOT DISTINCT FROM a.patient_name
      AND e.patient_age IS NOT DISTINCT FROM a.patient_age
      AND e.therapy_name IS NOT DISTINCT FROM a.therapy_name
      AND e.session_number IS NOT DISTINCT FROM a.session_number
      AND e.leave_session IS NOT DISTINCT FROM a.leave_session
      AND e.session_is_nok IS NOT DISTINCT FROM a.session_is_nok
      AND e.pain IS NOT DISTINCT FROM a.pain
      AND e.fatigue IS NOT DISTINCT FROM a.fatigue
      AND e.quality IS NOT DISTINCT FROM a.quality
      AND e.quality_reason_movement_detection IS NOT DISTINCT FROM a.quality_reason_movement_detection
      AND e.quality_reason_my_self_personal IS NOT DISTINCT FROM a.quality_reason_my_self_personal
      AND e.quality_reason_other IS NOT DISTINCT FROM a.quality_reason_other
      AND e.quality_reason_exercises IS NOT DISTINCT FROM a.quality_reason_exercises
      AND e.quality_reason_tablet IS NOT DISTINCT FROM a.quality_reason_tablet
      AND e.quality_reason_tablet_and_or_motion_trackers IS NOT DISTINCT FROM a.quality_reason_tablet_and_or_motion_trackers
      AND e.quality_reason_easy_of_use IS NOT DISTINCT FROM a.quality_reason_easy_of_use
      AND e.quality_reason_session_speed IS NOT DISTINCT FROM a.quality_reason_session_speed
      AND e.leave_exercise_system_problem IS NOT DISTINCT FROM a.leave_exercise_system_problem
      AND e.leave_exercise_other IS NOT DISTINCT FROM a.leave_exercise_other
      AND e.leave_exercise_unable_perform IS NOT DISTINCT FROM a.leave_exercise_unable_perform
      AND e.leave_exercise_pain IS NOT DISTINCT FROM a.leave_exercise_pain
      AND e.leave_exercise_tired IS NOT DISTINCT FROM a.leave_exercise_tired
      AND e.leave_exercise_technical_issues IS NOT DISTINCT FROM a.leave_exercise_technical_issues
      AND e.leave_exercise_difficulty IS NOT DISTINCT FROM a.leave_exercise_difficulty
      AND e.prescribed_repeats IS NOT DISTINCT FROM a.prescribed_repeats
      AND e.training_time IS NOT DISTINCT FROM a.training_time
      AND ((e.perc_correct_repeats IS NULL AND a.perc_correct_repeats IS NULL) OR coalesce(isnan(e.perc_correct_repeats) AND isnan(a.perc_correct_repeats), false) OR coalesce(NOT isnan(e.perc_correct_repeats) AND NOT isnan(a.perc_correct_repeats) AND abs(e.perc_correct_repeats - a.perc_correct_repeats) <= 1e-5 * greatest(abs(e.perc_correct_repeats), abs(a.perc_correct_repeats)), false))
      AND e.number_exercises IS NOT DISTINCT FROM a.number_exercises
      AND e.number_of_distinct_exercises IS NOT DISTINCT FROM a.number_of_distinct_exercises
      AND e.exercise_with_most_incorrect IS NOT DISTINCT FROM a.exercise_with_most_incorrect
      AND e.first_exercise_skipped IS NOT DISTINCT FROM a.first_exercise_skipped)
),
s AS (
    SELECT count(*) FILTER (WHERE na = 0) AS missing_rows, count(*) FILTER (WHERE ne = 0) AS extra_rows,
           count(*) FILTER (WHERE ne > 1 OR na > 1) AS repeated_keys, (SELECT c FROM changed) AS changed_rows
    FROM keys
)
SELECT missing_rows + extra_rows + repeated_keys + changed_rows = 0 AS matches, missing_rows, extra_rows, repeated_keys, changed_rows FROM s
