-- Seconds from request to first successful reply, per model and day of request.
WITH firsts AS (SELECT request_id, min(received_at) AS first FROM chat_replies WHERE status = 'ok' GROUP BY request_id),
waits AS (
  SELECT coalesce(model, 'chat-large-2024-04') AS model, epoch_us(requested_at) // 86400000000 AS d,
         epoch_us(first) - epoch_us(requested_at) AS s
  FROM message_requests LEFT JOIN firsts USING (request_id) WHERE requested_at IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY model, d ORDER BY s NULLS LAST) AS n, count(s) OVER (PARTITION BY model, d) AS answered FROM waits)
SELECT model, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, count(*) AS requests, count(s) AS answered, avg(s) / 1000000 AS mean_seconds,
       min(s) FILTER (2 * n >= answered) / 1000000 AS median_seconds, min(s) FILTER (100 * n >= 95 * answered) / 1000000 AS p95_seconds,
       max(s) / 1000000 AS max_seconds
FROM ranked GROUP BY model, d
