-- Non-NULL keys present in both feature runs.
SELECT DISTINCT e.session_group FROM features_expected e JOIN features_actual a ON e.session_group = a.session_group
