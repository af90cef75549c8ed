SELECT msg_offset, event_time, event_type,
    CASE event_type
        WHEN 'view' THEN 'visualizacion' WHEN 'cart' THEN 'carrito' WHEN 'purchase' THEN 'compra'
        ELSE event_type
    END AS tipo_interaccion,
    if(event_type = 'purchase', 1, 0) AS es_compra,
    product_id, category_id, category_code,
    string_split(nullif(category_code, ''), '.')[1] AS categoria_principal,
    string_split(category_code, '.')[2] AS subcategoria,
    string_split(category_code, '.')[3] AS tipo_producto,
    brand,
    coalesce(lower(nullif(brand, '')), 'sin_marca') AS brand_clean,
    price,
    CASE
        WHEN unrounded_price < 50 THEN 'barato' WHEN unrounded_price < 200 THEN 'medio'
        WHEN unrounded_price >= 200 THEN 'alto'
    END AS rango_precio,
    user_id, user_session, 'streaming' AS origen_flujo
FROM valid_messages
