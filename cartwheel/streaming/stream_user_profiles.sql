SELECT user_id, count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(22, 2) AS revenue,
    min(event_time) AS first_seen, max(event_time) AS last_seen,
    last(product_id ORDER BY event_time, msg_offset) FILTER (event_time IS NOT NULL) AS last_product
FROM valid_messages
GROUP BY user_id
