-- Every request, found when its key is a feature key, with the match count.
WITH k AS (SELECT session_group, count(*) AS n FROM features_expected WHERE session_group IS NOT NULL GROUP BY 1)
SELECT r.request_id, r.session_group, coalesce(k.n, 0) > 0 AS found, coalesce(k.n, 0) AS matches
FROM message_requests r LEFT JOIN k ON r.session_group = k.session_group
