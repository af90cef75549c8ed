WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER in_order AS is_change
    FROM fact_eventos
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price IS NOT NULL
    WINDOW in_order AS (PARTITION BY product_id ORDER BY event_time, evento_id)
),
versions AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY product_id ORDER BY event_time, evento_id)
        AS version
    FROM marked
)
SELECT product_id, version, price, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY product_id ORDER BY version) AS valid_to, count(*) AS facts
FROM versions
GROUP BY product_id, version, price
