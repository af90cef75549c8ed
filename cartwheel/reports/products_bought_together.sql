WITH items AS (
    SELECT DISTINCT user_id, user_session, product_id FROM fact_eventos
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND user_session <> ''
        AND product_id IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS held FROM items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    a.held AS baskets_a, b.held AS baskets_b,
    count(*) * (SELECT count(DISTINCT (user_id, user_session)) FROM items) / (a.held * b.held) AS lift
FROM counted a JOIN counted b USING (user_id, user_session)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.held, b.held
