WITH views AS (
    SELECT * FROM categorized_facts
    WHERE event_type = 'view' AND user_id IS NOT NULL AND user_session <> ''
        AND event_time IS NOT NULL AND product_id IS NOT NULL AND price > 0
),
medians AS (
    SELECT product_id, list_sort(list(price))[(count(*) + 1) // 2] AS usual FROM views GROUP BY ALL
),
points AS (
    SELECT category, ln(price * 100 / (usual * 100)) AS x,
        EXISTS (
            FROM fact_eventos c
            WHERE c.event_type = 'cart' AND c.user_id = v.user_id AND c.user_session = v.user_session
                AND c.product_id = v.product_id AND c.event_time >= v.event_time
        )::INT AS y
    FROM views v JOIN medians USING (product_id)
    WHERE price * 2 >= usual AND price <= usual * 2
)
SELECT category, count(*) AS views,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM points
GROUP BY category
