SELECT p.evento_id, count(v.evento_id) OVER (PARTITION BY p.evento_id) AS views,
    v.evento_id AS view_id,
    (epoch_us(p.event_time) - epoch_us(v.event_time)) // 1000000 AS seconds_to_buy,
    (p.price - v.price)::DECIMAL(13, 2) AS price_change
FROM fact_eventos p LEFT JOIN (FROM fact_eventos WHERE event_type = 'view') v
    ON v.user_id = p.user_id AND v.product_id = p.product_id
    AND v.event_time BETWEEN p.event_time - INTERVAL 7 DAY AND p.event_time
WHERE p.event_type = 'purchase' AND p.user_id IS NOT NULL AND p.product_id IS NOT NULL
    AND p.event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.evento_id ORDER BY v.event_time DESC, v.evento_id DESC) = 1
