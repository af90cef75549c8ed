SELECT c.evento_id, c.user_id, c.product_id, c.event_time AS carted_at, c.price,
    min(p.event_time) AS bought_later_at
FROM fact_eventos c LEFT JOIN (FROM fact_eventos WHERE event_type = 'purchase') p
    ON p.user_id = c.user_id AND p.product_id = c.product_id AND p.event_time >= c.event_time
WHERE c.event_type = 'cart' AND c.user_id IS NOT NULL AND c.product_id IS NOT NULL
    AND c.event_time < TIMESTAMP '2025-03-30'
GROUP BY c.evento_id, c.user_id, c.product_id, c.event_time, c.price
HAVING bought_later_at IS NULL OR bought_later_at > c.event_time + INTERVAL 24 HOUR
