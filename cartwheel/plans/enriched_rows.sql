SELECT row_seq, file_name, event_time, event_type,
    CASE event_type
        WHEN 'view' THEN 'visualizacion' WHEN 'cart' THEN 'carrito' WHEN 'purchase' THEN 'compra'
        ELSE 'desconocido'
    END AS tipo_interaccion,
    if(event_type = 'purchase', 1, 0) AS es_compra,
    product_id, category_id,
    coalesce(category_code, 'sin_categoria') AS category_code,
    string_split(coalesce(category_code, 'sin_categoria'), '.')[1] AS categoria_principal,
    string_split(category_code, '.')[2] AS subcategoria,
    string_split(category_code, '.')[3] AS tipo_producto,
    coalesce(brand, 'sin_marca') AS brand,
    lower(coalesce(brand, 'sin_marca')) AS brand_clean,
    price,
    CASE WHEN unrounded_price < 50 THEN 'barato' WHEN unrounded_price < 200 THEN 'medio' ELSE 'alto' END
        AS rango_precio,
    user_id, user_session, 'batch' AS origen_flujo
FROM valid_rows
