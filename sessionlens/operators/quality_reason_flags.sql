-- Any non-NULL flag value per session, taken as the largest.
SELECT session_group,
       max(quality_reason_movement_detection) AS quality_reason_movement_detection,
       max(quality_reason_my_self_personal) AS quality_reason_my_self_personal,
       max(quality_reason_other) AS quality_reason_other,
       max(quality_reason_exercises) AS quality_reason_exercises,
       max(quality_reason_tablet) AS quality_reason_tablet,
       max(quality_reason_tablet_and_or_motion_trackers) AS quality_reason_tablet_and_or_motion_trackers,
       max(quality_reason_easy_of_use) AS quality_reason_easy_of_use,
       max(quality_reason_session_speed) AS quality_reason_session_speed
FROM exercise_results GROUP BY session_group
