SELECT *, false AS is_new FROM dim_productos
UNION ALL
SELECT product_id, category_id, category_code, categoria_principal, subcategoria, tipo_producto,
    brand, brand_clean, price, rango_precio, true
FROM enriched_messages ANTI JOIN dim_productos USING (product_id)
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY msg_offset) = 1
