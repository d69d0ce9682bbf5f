-- Requests per UTC day of request: found keys, answered (some ok reply), failed (replies, none ok), untried.
WITH k AS (SELECT DISTINCT session_group FROM features_expected WHERE session_group IS NOT NULL),
c AS (
    SELECT request_id, bool_or(status = 'ok') AS ok FROM (SELECT DISTINCT ON (reply_id) * FROM chat_replies) GROUP BY request_id
),
r AS (
    SELECT CAST(m.requested_at AT TIME ZONE 'UTC' AS DATE) AS day, k.session_group IS NOT NULL AS found, c.ok
    FROM message_requests m LEFT JOIN k ON m.session_group = k.session_group LEFT JOIN c ON m.request_id = c.request_id
)
SELECT day, count(*) AS requests, count(*) FILTER (WHERE found) AS found, count(*) FILTER (WHERE ok) AS answered,
       count(*) FILTER (WHERE NOT ok) AS failed, count(*) FILTER (WHERE ok IS NULL) AS untried
FROM r GROUP BY day
