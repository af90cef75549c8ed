SELECT product_id, categoria_principal, brand_clean,
    count(*) FILTER (event_type = 'view') AS views,
    count(DISTINCT user_id) FILTER (event_type = 'view') AS viewers,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(f.price) FILTER (event_type = 'purchase'), 0)::DECIMAL(22, 2) AS revenue,
    max(event_time) FILTER (event_type = 'purchase') AS last_purchase_at,
    purchases / nullif(views, 0) AS purchases_per_view
FROM dim_productos LEFT JOIN fact_eventos f USING (product_id)
GROUP BY product_id, categoria_principal, brand_clean
