-- Session features from the attempt table passed as {attempts}: one row per
-- (session, exercise name) of mergeable partial aggregates, then one row per
-- session. Same rules as sessionlens.operators.features.session_features.
WITH partials AS (
    SELECT session_group, exercise_name,
           count(*) AS attempt_rows,
           count_if(leave_exercise = 'system_problem') AS leave_exercise_system_problem,
           count_if(leave_exercise = 'other') AS leave_exercise_other,
           count_if(leave_exercise = 'unable_perform') AS leave_exercise_unable_perform,
           count_if(leave_exercise = 'pain') AS leave_exercise_pain,
           count_if(leave_exercise = 'tired') AS leave_exercise_tired,
           count_if(leave_exercise = 'technical_issues') AS leave_exercise_technical_issues,
           count_if(leave_exercise = 'difficulty') AS leave_exercise_difficulty,
           sum(prescribed_repeats) AS prescribed_repeats,
           sum(training_time) AS training_time,
           sum(correct_repeats) AS correct_sum,
           sum(correct_repeats + wrong_repeats) AS answered_sum,
           sum(wrong_repeats) AS wrong_sum,
           max(patient_id) AS patient_id,
           max(patient_name) AS patient_name,
           max(patient_age) AS patient_age,
           max(therapy_name) AS therapy_name,
           max(session_number) AS session_number,
           max(leave_session) AS leave_session,
           max(session_is_nok) AS session_is_nok,
           max(pain) AS pain,
           max(fatigue) AS fatigue,
           max(quality) AS quality,
           max(quality_reason_movement_detection) AS quality_reason_movement_detection,
           max(quality_reason_my_self_personal) AS quality_reason_my_self_personal,
           max(quality_reason_other) AS quality_reason_other,
           max(quality_reason_exercises) AS quality_reason_exercises,
           max(quality_reason_tablet) AS quality_reason_tablet,
           max(quality_reason_tablet_and_or_motion_trackers) AS quality_reason_tablet_and_or_motion_trackers,
           max(quality_reason_easy_of_use) AS quality_reason_easy_of_use,
           max(quality_reason_session_speed) AS quality_reason_session_speed,
           min(CASE WHEN leave_exercise IS NOT NULL THEN named_struct(
               'order_null', exercise_order IS NULL, 'order', exercise_order,
               'name_null', exercise_name IS NULL, 'name', exercise_name) END) AS first_skip
    FROM {attempts}
    GROUP BY session_group, exercise_name
),
sessions AS (
    SELECT session_group,
           max(patient_id) AS patient_id,
           max(patient_name) AS patient_name,
           max(patient_age) AS patient_age,
           max(therapy_name) AS therapy_name,
           max(session_number) AS session_number,
           max(leave_session) AS leave_session,
           max(session_is_nok) AS session_is_nok,
           max(pain) AS pain,
           max(fatigue) AS fatigue,
           max(quality) AS quality,
           max(quality_reason_movement_detection) AS quality_reason_movement_detection,
           max(quality_reason_my_self_personal) AS quality_reason_my_self_personal,
           max(quality_reason_other) AS quality_reason_other,
           max(quality_reason_exercises) AS quality_reason_exercises,
           max(quality_reason_tablet) AS quality_reason_tablet,
           max(quality_reason_tablet_and_or_motion_trackers) AS quality_reason_tablet_and_or_motion_trackers,
           max(quality_reason_easy_of_use) AS quality_reason_easy_of_use,
           max(quality_reason_session_speed) AS quality_reason_session_speed,
           sum(leave_exercise_system_problem) AS leave_exercise_system_problem,
           sum(leave_exercise_other) AS leave_exercise_other,
           sum(leave_exercise_unable_perform) AS leave_exercise_unable_perform,
           sum(leave_exercise_pain) AS leave_exercise_pain,
           sum(leave_exercise_tired) AS leave_exercise_tired,
           sum(leave_exercise_technical_issues) AS leave_exercise_technical_issues,
           sum(leave_exercise_difficulty) AS leave_exercise_difficulty,
           sum(prescribed_repeats) AS prescribed_repeats,
           sum(training_time) AS training_time,
           sum(attempt_rows) AS attempt_rows,
           sum(correct_sum) AS correct_sum,
           sum(answered_sum) AS answered_sum,
           count(exercise_name) AS distinct_names,
           max(wrong_sum) AS max_wrong,
           min_by(exercise_name, named_struct(
               'total_null', wrong_sum IS NULL, 'neg_total', -wrong_sum,
               'name_null', exercise_name IS NULL, 'name', exercise_name)) AS worst,
           min(first_skip) AS first_skip
    FROM partials
    GROUP BY session_group
)
SELECT session_group,
       patient_id,
           patient_name,
           patient_age,
           therapy_name,
           session_number,
           leave_session,
           session_is_nok,
           pain,
           fatigue,
           quality,
           quality_reason_movement_detection,
           quality_reason_my_self_personal,
           quality_reason_other,
           quality_reason_exercises,
           quality_reason_tablet,
           quality_reason_tablet_and_or_motion_trackers,
           quality_reason_easy_of_use,
           quality_reason_session_speed,
       CASE WHEN session_group IS NULL THEN 0 ELSE coalesce(leave_exercise_system_problem, 0) END AS leave_exercise_system_problem,
           CASE WHEN session_group IS NULL THEN 0 ELSE coalesce(leave_exercise_other, 0) END AS leave_exercise_other,
           CASE WHEN session_group IS NULL THEN 0 ELSE coalesce(leave_exercise_unable_perform, 0) END AS leave_exercise_unable_perform,
           CASE WHEN session_group IS NULL THEN 0 ELSE coalesce(leave_exercise_pain, 0) END AS leave_exercise_pain,
           CASE WHEN session_group IS NULL THEN 0 ELSE coalesce(leave_exercise_tired, 0) END AS leave_exercise_tired,
           CASE WHEN session_group IS NULL THEN 0 ELSE coalesce(leave_exercise_technical_issues, 0) END AS leave_exercise_technical_issues,
           CASE WHEN session_group IS NULL THEN 0 ELSE coalesce(leave_exercise_difficulty, 0) END AS leave_exercise_difficulty,
       CASE WHEN session_group IS NULL THEN 0 ELSE coalesce(prescribed_repeats, 0) END AS prescribed_repeats,
       CASE WHEN session_group IS NULL THEN 0 ELSE coalesce(training_time, 0) END AS training_time,
       CASE WHEN session_group IS NOT NULL THEN CAST(try_divide(correct_sum, answered_sum) AS DOUBLE) END AS perc_correct_repeats,
       CASE WHEN session_group IS NULL THEN 0 ELSE attempt_rows END AS number_exercises,
       CASE WHEN session_group IS NULL THEN 0 ELSE distinct_names END AS number_of_distinct_exercises,
       CASE WHEN session_group IS NOT NULL THEN (CASE WHEN max_wrong = 0 THEN 'None' ELSE worst END) END AS exercise_with_most_incorrect,
       CASE WHEN session_group IS NOT NULL THEN first_skip.name END AS first_exercise_skipped
FROM sessions
