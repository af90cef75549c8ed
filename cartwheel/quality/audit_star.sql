WITH keys AS (
    SELECT 'dim_productos' AS table_name, product_id AS key FROM dim_productos
    UNION ALL SELECT 'dim_usuarios', user_id FROM dim_usuarios
    UNION ALL SELECT 'fact_eventos', evento_id FROM fact_eventos
),
copies AS (SELECT *, count(*) OVER (PARTITION BY table_name, key) AS copies FROM keys),
fact_rules AS (
    SELECT
        count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM dim_productos))
            AS foreign_key_product_id,
        count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM dim_usuarios)) AS foreign_key_user_id,
        count(*) FILTER (length(event_type) > 50 OR length(tipo_interaccion) > 50) AS text_length,
        count(*) FILTER (coalesce(origen_flujo, '') NOT IN ('batch', 'streaming')) AS known_origin,
        count(*) FILTER (tipo_interaccion IS DISTINCT FROM CASE event_type
            WHEN 'view' THEN 'visualizacion' WHEN 'cart' THEN 'carrito' WHEN 'purchase' THEN 'compra'
            ELSE if(origen_flujo = 'batch', 'desconocido', event_type)
        END) AS interaction_label,
        count(*) FILTER (es_compra IS DISTINCT FROM if(event_type = 'purchase', 1, 0)) AS purchase_flag
    FROM fact_eventos
)
SELECT table_name, 'primary_key' AS rule,
    count(copies) FILTER (key IS NULL OR copies > 1) AS violations
FROM (VALUES ('dim_productos'), ('dim_usuarios'), ('fact_eventos')) tables(table_name)
LEFT JOIN copies USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'fact_eventos', rule, violations FROM fact_rules UNPIVOT (violations FOR rule IN (COLUMNS(*)))
