-- Not-OK session keys no request names, with their smallest patient id.
WITH s AS (
    SELECT session_group, bool_or(coalesce(session_is_nok = 1, false)) AS nok, min(patient_id) AS patient_id
    FROM features_expected GROUP BY session_group
)
SELECT session_group, patient_id FROM s
WHERE nok AND NOT EXISTS (SELECT 1 FROM message_requests r WHERE r.session_group = s.session_group)
