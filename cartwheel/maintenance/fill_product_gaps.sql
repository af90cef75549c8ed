WITH latest AS (
    SELECT product_id,
        arg_max(brand, row_seq) FILTER (brand <> 'sin_marca') AS new_brand,
        arg_max(category_code, row_seq) FILTER (category_code <> 'sin_categoria') AS new_code
    FROM valid_rows GROUP BY product_id
),
flagged AS (
    SELECT *,
        coalesce(brand, '') IN ('', 'sin_marca') AND new_brand IS NOT NULL AS brand_filled,
        coalesce(category_code, '') IN ('', 'sin_categoria') AND new_code IS NOT NULL AS category_filled
    FROM dim_productos JOIN latest USING (product_id)
)
SELECT product_id,
    if(brand_filled, new_brand, brand) AS brand,
    if(brand_filled, lower(new_brand), brand_clean) AS brand_clean,
    if(category_filled, new_code, category_code) AS category_code,
    if(category_filled, string_split(new_code, '.')[1], categoria_principal) AS categoria_principal,
    if(category_filled, string_split(new_code, '.')[2], subcategoria) AS subcategoria,
    if(category_filled, string_split(new_code, '.')[3], tipo_producto) AS tipo_producto,
    brand_filled, category_filled
FROM flagged
WHERE brand_filled OR category_filled
