-- Requests whose resolved model has no price.
SELECT request_id, coalesce(model, 'chat-large-2024-04') AS model FROM message_requests
WHERE coalesce(model, 'chat-large-2024-04') NOT IN (SELECT model FROM chat_prices)
