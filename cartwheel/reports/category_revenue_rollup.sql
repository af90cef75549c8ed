SELECT (3 - grouping(category) - grouping(subcategoria) - grouping(tipo_producto))::INT AS depth,
    category AS categoria_principal, subcategoria, tipo_producto, count(*) AS purchases,
    count(DISTINCT user_id) AS buyers, coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue
FROM categorized_facts
WHERE event_type = 'purchase'
GROUP BY ROLLUP (category, subcategoria, tipo_producto)
HAVING count(*) > 0
