WITH classes AS (
    SELECT product_id, categoria_principal, rango_precio FROM enriched_rows
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY row_seq) = 1
)
SELECT categoria_principal, rango_precio, count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases, count(DISTINCT user_id) AS users,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(22, 2) AS revenue
FROM valid_rows JOIN classes USING (product_id)
GROUP BY ALL
