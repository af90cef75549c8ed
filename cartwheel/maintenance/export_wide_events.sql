SELECT evento_id, event_time::DATE AS event_date, event_time, tipo_interaccion, user_id, user_session,
    product_id, f.price, origen_flujo, categoria_principal, subcategoria, tipo_producto, brand_clean,
    rango_precio, p.price AS list_price
FROM fact_eventos f LEFT JOIN dim_productos p USING (product_id)
