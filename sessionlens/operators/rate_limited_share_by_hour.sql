-- Calls, rate-limited calls and their share per UTC hour.
WITH d AS (SELECT DISTINCT ON (reply_id) * FROM chat_replies)
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS calls, count(*) FILTER (WHERE status = 'rate_limited') AS rate_limited,
       CAST(count(*) FILTER (WHERE status = 'rate_limited') AS DOUBLE) / count(*) AS share
FROM d GROUP BY 1
