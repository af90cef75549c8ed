WITH batch AS (
    FROM enriched_rows QUALIFY row_seq = min(row_seq) OVER (PARTITION BY product_id)
),
stream AS (
    FROM enriched_messages QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY product_id)
)
SELECT product_id, column_name, batch_value, stream_value
FROM batch b JOIN stream s USING (product_id),
    LATERAL (
        VALUES
            ('categoria_principal', b.categoria_principal, s.categoria_principal),
            ('brand_clean', b.brand_clean, s.brand_clean),
            ('rango_precio', b.rango_precio, s.rango_precio)
    ) compared(column_name, batch_value, stream_value)
WHERE batch_value IS DISTINCT FROM stream_value
