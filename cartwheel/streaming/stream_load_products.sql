SELECT product_id, category_id, category_code, categoria_principal, subcategoria, tipo_producto,
    brand, brand_clean, price, rango_precio
FROM enriched_messages
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY msg_offset) = 1
