-- Share of sessions flagging each quality reason, per therapy.
WITH long AS (
    SELECT therapy_name, 'quality_reason_movement_detection' AS reason, quality_reason_movement_detection AS v FROM features_expected
    UNION ALL SELECT therapy_name, 'quality_reason_my_self_personal' AS reason, quality_reason_my_self_personal AS v FROM features_expected
    UNION ALL SELECT therapy_name, 'quality_reason_other' AS reason, quality_reason_other AS v FROM features_expected
    UNION ALL SELECT therapy_name, 'quality_reason_exercises' AS reason, quality_reason_exercises AS v FROM features_expected
    UNION ALL SELECT therapy_name, 'quality_reason_tablet' AS reason, quality_reason_tablet AS v FROM features_expected
    UNION ALL SELECT therapy_name, 'quality_reason_tablet_and_or_motion_trackers' AS reason, quality_reason_tablet_and_or_motion_trackers AS v FROM features_expected
    UNION ALL SELECT therapy_name, 'quality_reason_easy_of_use' AS reason, quality_reason_easy_of_use AS v FROM features_expected
    UNION ALL SELECT therapy_name, 'quality_reason_session_speed' AS reason, quality_reason_session_speed AS v FROM features_expected
)
SELECT therapy_name, reason, count(v) AS sessions, count(*) FILTER (WHERE v = 1) AS flagged,
       CAST(count(*) FILTER (WHERE v = 1) AS DOUBLE) / nullif(count(v), 0) AS share
FROM long GROUP BY therapy_name, reason
