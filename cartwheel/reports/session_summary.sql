SELECT user_id, user_session, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS events,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT product_id) AS products,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(22, 2) AS revenue,
    first(product_id ORDER BY event_time, evento_id)
        FILTER (event_time IS NOT NULL AND product_id IS NOT NULL) AS entry_product,
    last(product_id ORDER BY event_time, evento_id)
        FILTER (event_time IS NOT NULL AND product_id IS NOT NULL) AS exit_product
FROM fact_eventos
WHERE user_id IS NOT NULL AND user_session <> ''
GROUP BY ALL
