SELECT c.msg_offset AS cart_offset, c.user_id, c.product_id, c.event_time AS carted_at,
    p.msg_offset AS purchase_offset, p.event_time AS purchased_at
FROM valid_messages c LEFT JOIN (FROM valid_messages WHERE event_type = 'purchase') p
    ON p.user_id = c.user_id AND p.product_id = c.product_id
    AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 60 MINUTE
WHERE c.event_type = 'cart' AND c.event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.msg_offset ORDER BY p.event_time, p.msg_offset) = 1
