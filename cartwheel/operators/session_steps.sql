SELECT *,
    lag(product_id) OVER (PARTITION BY user_id, user_session ORDER BY event_time, evento_id)
        AS previous_product
FROM fact_eventos
WHERE user_id IS NOT NULL AND user_session <> '' AND product_id IS NOT NULL AND event_time IS NOT NULL
