-- Sessions whose rows hold two or more distinct non-NULL values of an attribute.
WITH long AS (
    SELECT session_group, 'patient_id' AS attribute, CAST(patient_id AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'patient_name' AS attribute, CAST(patient_name AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'patient_age' AS attribute, CAST(patient_age AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'therapy_name' AS attribute, CAST(therapy_name AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'session_number' AS attribute, CAST(session_number AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'leave_session' AS attribute, CAST(leave_session AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'session_is_nok' AS attribute, CAST(session_is_nok AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'pain' AS attribute, CAST(pain AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'fatigue' AS attribute, CAST(fatigue AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'quality' AS attribute, CAST(quality AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'quality_reason_movement_detection' AS attribute, CAST(quality_reason_movement_detection AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'quality_reason_my_self_personal' AS attribute, CAST(quality_reason_my_self_personal AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'quality_reason_other' AS attribute, CAST(quality_reason_other AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'quality_reason_exercises' AS attribute, CAST(quality_reason_exercises AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'quality_reason_tablet' AS attribute, CAST(quality_reason_tablet AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'quality_reason_tablet_and_or_motion_trackers' AS attribute, CAST(quality_reason_tablet_and_or_motion_trackers AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'quality_reason_easy_of_use' AS attribute, CAST(quality_reason_easy_of_use AS VARCHAR) AS v FROM exercise_results
    UNION ALL SELECT session_group, 'quality_reason_session_speed' AS attribute, CAST(quality_reason_session_speed AS VARCHAR) AS v FROM exercise_results
)
SELECT session_group, attribute, count(DISTINCT v) AS distinct_values, count(*) FILTER (WHERE v IS NULL) AS null_rows
FROM long GROUP BY session_group, attribute HAVING count(DISTINCT v) >= 2
