SELECT 'dim_productos' AS table_name, product_id AS key_value, count(*) AS facts,
    min(evento_id) AS first_id
FROM fact_eventos ANTI JOIN dim_productos USING (product_id)
WHERE product_id IS NOT NULL GROUP BY product_id
UNION ALL
SELECT 'dim_usuarios', user_id, count(*), min(evento_id)
FROM fact_eventos ANTI JOIN dim_usuarios USING (user_id)
WHERE user_id IS NOT NULL GROUP BY user_id
