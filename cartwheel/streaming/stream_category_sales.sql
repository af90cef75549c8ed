SELECT event_time::DATE AS event_date, coalesce(categoria_principal, 'sin_categoria') AS category,
    rango_precio, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
    coalesce(sum(m.price), 0)::DECIMAL(22, 2) AS revenue
FROM valid_messages m LEFT JOIN dim_productos USING (product_id)
WHERE event_type = 'purchase' AND event_time IS NOT NULL
GROUP BY ALL
