SELECT f.*, coalesce(p.categoria_principal, 'sin_categoria') AS category,
    p.subcategoria, p.tipo_producto, p.brand_clean, p.category_code
FROM fact_eventos f LEFT JOIN dim_productos p USING (product_id)
