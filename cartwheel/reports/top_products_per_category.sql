WITH sales AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, category, product_id,
        count(*) AS purchases, coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue
    FROM categorized_facts
    WHERE event_type = 'purchase' AND product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, category,
    row_number() OVER (PARTITION BY week_start, category ORDER BY revenue DESC, product_id)::INT
        AS position,
    product_id, purchases, revenue
FROM sales
QUALIFY position <= 5
