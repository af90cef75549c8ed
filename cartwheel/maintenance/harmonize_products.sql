WITH known AS (
    SELECT product_id, category_id, nullif(nullif(category_code, ''), 'sin_categoria') AS code,
        nullif(nullif(brand, ''), 'sin_marca') AS name, price, rango_precio
    FROM dim_productos
),
rewritten AS (
    SELECT product_id, category_id, code AS category_code,
        string_split(code, '.')[1] AS categoria_principal, string_split(code, '.')[2] AS subcategoria,
        string_split(code, '.')[3] AS tipo_producto, name AS brand,
        coalesce(lower(name), 'sin_marca') AS brand_clean, price,
        if(price IS NULL, NULL, rango_precio) AS rango_precio
    FROM known
)
SELECT *, product_id IN (SELECT product_id FROM (FROM rewritten EXCEPT FROM dim_productos)) AS changed
FROM rewritten
