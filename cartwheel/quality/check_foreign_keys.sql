SELECT evento_id, 'product_id' AS column_name, product_id AS missing_key
FROM fact_eventos ANTI JOIN dim_productos USING (product_id) WHERE product_id IS NOT NULL
UNION ALL
SELECT evento_id, 'user_id', user_id
FROM fact_eventos ANTI JOIN dim_usuarios USING (user_id) WHERE user_id IS NOT NULL
