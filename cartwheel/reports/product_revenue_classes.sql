WITH ranked AS (
    SELECT product_id, sum(price)::DECIMAL(22, 2) AS revenue,
        row_number() OVER best_first AS position,
        sum(sum(price)) OVER best_first AS running, sum(sum(price)) OVER () AS overall
    FROM fact_eventos
    WHERE event_type = 'purchase' AND product_id IS NOT NULL
    GROUP BY product_id
    HAVING sum(price) > 0
    WINDOW best_first AS (ORDER BY sum(price) DESC, product_id)
)
SELECT product_id, revenue, position, running / overall AS cumulative_share,
    CASE
        WHEN (running - revenue) * 100 < overall * 80 THEN 'A'
        WHEN (running - revenue) * 100 < overall * 95 THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM ranked
