-- Per request: distinct attempts, rate limits, final status, success and timing.
WITH d AS (SELECT DISTINCT ON (reply_id) * FROM chat_replies)
SELECT request_id, count(*) AS attempts, count(*) FILTER (WHERE status = 'rate_limited') AS rate_limited,
       arg_max(status, (attempt, received_at, reply_id)) AS final_status, bool_or(status = 'ok') AS succeeded,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM d GROUP BY request_id
