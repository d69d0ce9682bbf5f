-- Chat request of every request whose key is a feature key; a repeated key uses its first prompt in byte order.
WITH t AS (SELECT template_name, arg_max(body, version) AS body FROM prompt_templates GROUP BY template_name),
f AS (
    SELECT session_group, coalesce(session_is_nok = 1, false) AS is_nok,
           coalesce(patient_id, 'None') AS patient_id,
       coalesce(patient_name, 'None') AS patient_name,
       coalesce(CAST(patient_age AS VARCHAR), 'None') AS patient_age,
       coalesce(therapy_name, 'None') AS therapy_name,
       coalesce(CAST(session_number AS VARCHAR), 'None') AS session_number,
       coalesce(leave_session, 'None') AS leave_session,
       coalesce(CAST(session_is_nok AS VARCHAR), 'None') AS session_is_nok,
       coalesce(CAST(pain AS VARCHAR), 'None') AS pain,
       coalesce(CAST(fatigue AS VARCHAR), 'None') AS fatigue,
       coalesce(CAST(quality AS VARCHAR), 'None') AS quality,
       coalesce(CAST(quality_reason_movement_detection AS VARCHAR), 'None') AS quality_reason_movement_detection,
       coalesce(CAST(quality_reason_my_self_personal AS VARCHAR), 'None') AS quality_reason_my_self_personal,
       coalesce(CAST(quality_reason_other AS VARCHAR), 'None') AS quality_reason_other,
       coalesce(CAST(quality_reason_exercises AS VARCHAR), 'None') AS quality_reason_exercises,
       coalesce(CAST(quality_reason_tablet AS VARCHAR), 'None') AS quality_reason_tablet,
       coalesce(CAST(quality_reason_tablet_and_or_motion_trackers AS VARCHAR), 'None') AS quality_reason_tablet_and_or_motion_trackers,
       coalesce(CAST(quality_reason_easy_of_use AS VARCHAR), 'None') AS quality_reason_easy_of_use,
       coalesce(CAST(quality_reason_session_speed AS VARCHAR), 'None') AS quality_reason_session_speed,
       coalesce(CAST(leave_exercise_system_problem AS VARCHAR), 'None') AS leave_exercise_system_problem,
       coalesce(CAST(leave_exercise_other AS VARCHAR), 'None') AS leave_exercise_other,
       coalesce(CAST(leave_exercise_unable_perform AS VARCHAR), 'None') AS leave_exercise_unable_perform,
       coalesce(CAST(leave_exercise_pain AS VARCHAR), 'None') AS leave_exercise_pain,
       coalesce(CAST(leave_exercise_tired AS VARCHAR), 'None') AS leave_exercise_tired,
       coalesce(CAST(leave_exercise_technical_issues AS VARCHAR), 'None') AS leave_exercise_technical_issues,
       coalesce(CAST(leave_exercise_difficulty AS VARCHAR), 'None') AS leave_exercise_difficulty,
       coalesce(CAST(prescribed_repeats AS VARCHAR), 'None') AS prescribed_repeats,
       coalesce(CAST(training_time AS VARCHAR), 'None') AS training_time,
       CASE WHEN perc_correct_repeats IS NULL THEN 'None' WHEN isnan(perc_correct_repeats) THEN 'nan' ELSE CAST(perc_correct_repeats AS VARCHAR) END AS perc_correct_repeats,
       coalesce(CAST(number_exercises AS VARCHAR), 'None') AS number_exercises,
       coalesce(CAST(number_of_distinct_exercises AS VARCHAR), 'None') AS number_of_distinct_exercises,
       coalesce(exercise_with_most_incorrect, 'None') AS exercise_with_most_incorrect,
       coalesce(first_exercise_skipped, 'None') AS first_exercise_skipped
    FROM features_expected
),
sc AS (
    SELECT f.*, CASE WHEN f.is_nok THEN replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace((SELECT body FROM t WHERE template_name = 'scenario_nok'), '{patient_id}', f.patient_id), '{patient_name}', f.patient_name), '{patient_age}', f.patient_age), '{therapy_name}', f.therapy_name), '{session_number}', f.session_number), '{leave_session}', f.leave_session), '{session_is_nok}', f.session_is_nok), '{pain}', f.pain), '{fatigue}', f.fatigue), '{quality}', f.quality), '{quality_reason_movement_detection}', f.quality_reason_movement_detection), '{quality_reason_my_self_personal}', f.quality_reason_my_self_personal), '{quality_reason_other}', f.quality_reason_other), '{quality_reason_exercises}', f.quality_reason_exercises), '{quality_reason_tablet}', f.quality_reason_tablet), '{quality_reason_tablet_and_or_motion_trackers}', f.quality_reason_tablet_and_or_motion_trackers), '{quality_reason_easy_of_use}', f.quality_reason_easy_of_use), '{quality_reason_session_speed}', f.quality_reason_session_speed), '{leave_exercise_system_problem}', f.leave_exercise_system_problem), '{leave_exercise_other}', f.leave_exercise_other), '{leave_exercise_unable_perform}', f.leave_exercise_unable_perform), '{leave_exercise_pain}', f.leave_exercise_pain), '{leave_exercise_tired}', f.leave_exercise_tired), '{leave_exercise_technical_issues}', f.leave_exercise_technical_issues), '{leave_exercise_difficulty}', f.leave_exercise_difficulty), '{prescribed_repeats}', f.prescribed_repeats), '{training_time}', f.training_time), '{perc_correct_repeats}', f.perc_correct_repeats), '{number_exercises}', f.number_exercises), '{number_of_distinct_exercises}', f.number_of_distinct_exercises), '{exercise_with_most_incorrect}', f.exercise_with_most_incorrect), '{first_exercise_skipped}', f.first_exercise_skipped) ELSE replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace((SELECT body FROM t WHERE template_name = 'scenario_ok'), '{patient_id}', f.patient_id), '{patient_name}', f.patient_name), '{patient_age}', f.patient_age), '{therapy_name}', f.therapy_name), '{session_number}', f.session_number), '{leave_session}', f.leave_session), '{session_is_nok}', f.session_is_nok), '{pain}', f.pain), '{fatigue}', f.fatigue), '{quality}', f.quality), '{quality_reason_movement_detection}', f.quality_reason_movement_detection), '{quality_reason_my_self_personal}', f.quality_reason_my_self_personal), '{quality_reason_other}', f.quality_reason_other), '{quality_reason_exercises}', f.quality_reason_exercises), '{quality_reason_tablet}', f.quality_reason_tablet), '{quality_reason_tablet_and_or_motion_trackers}', f.quality_reason_tablet_and_or_motion_trackers), '{quality_reason_easy_of_use}', f.quality_reason_easy_of_use), '{quality_reason_session_speed}', f.quality_reason_session_speed), '{leave_exercise_system_problem}', f.leave_exercise_system_problem), '{leave_exercise_other}', f.leave_exercise_other), '{leave_exercise_unable_perform}', f.leave_exercise_unable_perform), '{leave_exercise_pain}', f.leave_exercise_pain), '{leave_exercise_tired}', f.leave_exercise_tired), '{leave_exercise_technical_issues}', f.leave_exercise_technical_issues), '{leave_exercise_difficulty}', f.leave_exercise_difficulty), '{prescribed_repeats}', f.prescribed_repeats), '{training_time}', f.training_time), '{perc_correct_repeats}', f.perc_correct_repeats), '{number_exercises}', f.number_exercises), '{number_of_distinct_exercises}', f.number_of_distinct_exercises), '{exercise_with_most_incorrect}', f.exercise_with_most_incorrect), '{first_exercise_skipped}', f.first_exercise_skipped) END AS scenario_description
    FROM f
),
up AS (
    SELECT f.session_group, min(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace((SELECT body FROM t WHERE template_name = 'user'), '{patient_id}', f.patient_id), '{patient_name}', f.patient_name), '{patient_age}', f.patient_age), '{therapy_name}', f.therapy_name), '{session_number}', f.session_number), '{leave_session}', f.leave_session), '{session_is_nok}', f.session_is_nok), '{pain}', f.pain), '{fatigue}', f.fatigue), '{quality}', f.quality), '{quality_reason_movement_detection}', f.quality_reason_movement_detection), '{quality_reason_my_self_personal}', f.quality_reason_my_self_personal), '{quality_reason_other}', f.quality_reason_other), '{quality_reason_exercises}', f.quality_reason_exercises), '{quality_reason_tablet}', f.quality_reason_tablet), '{quality_reason_tablet_and_or_motion_trackers}', f.quality_reason_tablet_and_or_motion_trackers), '{quality_reason_easy_of_use}', f.quality_reason_easy_of_use), '{quality_reason_session_speed}', f.quality_reason_session_speed), '{leave_exercise_system_problem}', f.leave_exercise_system_problem), '{leave_exercise_other}', f.leave_exercise_other), '{leave_exercise_unable_perform}', f.leave_exercise_unable_perform), '{leave_exercise_pain}', f.leave_exercise_pain), '{leave_exercise_tired}', f.leave_exercise_tired), '{leave_exercise_technical_issues}', f.leave_exercise_technical_issues), '{leave_exercise_difficulty}', f.leave_exercise_difficulty), '{prescribed_repeats}', f.prescribed_repeats), '{training_time}', f.training_time), '{perc_correct_repeats}', f.perc_correct_repeats), '{number_exercises}', f.number_exercises), '{number_of_distinct_exercises}', f.number_of_distinct_exercises), '{exercise_with_most_incorrect}', f.exercise_with_most_incorrect), '{first_exercise_skipped}', f.first_exercise_skipped), '{scenario_description}', f.scenario_description)) AS user_prompt FROM sc AS f WHERE f.session_group IS NOT NULL GROUP BY 1
)
SELECT r.request_id, r.session_group, coalesce(r.model, 'chat-large-2024-04') AS model,
       CAST(coalesce(r.temperature, 0.7) AS DOUBLE) AS temperature,
       [{'role': 'system', 'content': (SELECT body FROM t WHERE template_name = 'system')},
        {'role': 'user', 'content': up.user_prompt}] AS messages
FROM message_requests r JOIN up ON r.session_group = up.session_group
