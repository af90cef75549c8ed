WITH viewers AS (
    SELECT product_id, user_id, count(*) OVER (PARTITION BY product_id) AS size
    FROM (SELECT DISTINCT product_id, user_id FROM fact_eventos WHERE event_type = 'view')
    WHERE product_id IS NOT NULL AND user_id IS NOT NULL
    QUALIFY size >= 5
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_users,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM viewers a JOIN viewers b USING (user_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING 10 * count(*) >= 3 * (a.size + b.size - count(*))
