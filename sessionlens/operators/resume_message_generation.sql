-- Requests without a successful stored reply, with prior attempts and last status.
WITH d AS (SELECT DISTINCT ON (reply_id) * FROM chat_replies),
per AS (
    SELECT request_id, count(*) AS n, arg_max(status, (attempt, received_at, reply_id)) AS last_status, bool_or(status = 'ok') AS done
    FROM d GROUP BY request_id
)
SELECT r.request_id, r.session_group, coalesce(per.n, 0) AS prior_attempts, per.last_status
FROM message_requests r LEFT JOIN per ON r.request_id = per.request_id
WHERE NOT coalesce(per.done, false)
