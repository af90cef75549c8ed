WITH priced AS (
    SELECT *, CASE WHEN price < 50 THEN 'barato' WHEN price < 200 THEN 'medio' ELSE 'alto' END AS band
    FROM fact_eventos WHERE price > 0 AND event_time IS NOT NULL
),
latest AS (
    FROM priced
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, evento_id DESC) = 1
)
SELECT d.product_id, d.rango_precio AS stored_band, latest.band AS latest_band,
    latest.price AS latest_price, latest.event_time AS priced_at,
    count(sold.evento_id) AS misfiled_purchases, coalesce(sum(sold.price), 0) AS misfiled_revenue
FROM dim_productos d
JOIN latest USING (product_id)
LEFT JOIN priced sold ON sold.product_id = d.product_id AND sold.event_type = 'purchase'
    AND sold.band IS DISTINCT FROM d.rango_precio
WHERE latest.band IS DISTINCT FROM d.rango_precio
GROUP BY ALL
