WITH RECURSIVE kept AS (
    SELECT * FROM session_steps
    QUALIFY count(*) FILTER (event_type = 'purchase') OVER (
        PARTITION BY user_id, user_session ORDER BY event_time, evento_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) = 0
),
visits AS (
    SELECT product_id, lead(product_id) OVER in_order AS next_product,
        lead(event_type) OVER in_order = 'purchase' AS buys_next
    FROM kept
    WINDOW in_order AS (PARTITION BY user_id, user_session ORDER BY event_time, evento_id)
    QUALIFY event_type IS DISTINCT FROM 'purchase'
),
chances AS (
    SELECT 0 AS iteration, product_id, count(*) AS visits, 0::DOUBLE AS probability
    FROM visits GROUP BY product_id
    UNION ALL
    SELECT own.iteration + 1, own.product_id, count(*),
        avg(if(buys_next, 1, coalesce(ahead.probability, 0)))
    FROM chances own
    JOIN visits USING (product_id)
    LEFT JOIN chances ahead ON ahead.product_id = next_product
    WHERE own.iteration < 20
    GROUP BY own.iteration, own.product_id
)
SELECT product_id, visits, probability FROM chances WHERE iteration = 20
