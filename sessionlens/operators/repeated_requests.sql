-- Session keys requested two or more times.
SELECT session_group, count(*) AS requests, min(request_id) AS first_request_id,
       min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
FROM message_requests WHERE session_group IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
