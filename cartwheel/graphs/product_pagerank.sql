WITH RECURSIVE links AS (
    SELECT previous_product AS source, product_id AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY previous_product) AS share
    FROM session_steps WHERE previous_product <> product_id GROUP BY previous_product, product_id
),
products AS (SELECT DISTINCT product_id FROM session_steps),
size AS (SELECT count(*) AS n FROM products),
scores AS (
    SELECT 0 AS iteration, product_id, 1 / n AS score FROM products, size
    UNION ALL
    SELECT iteration + 1, product_id,
        0.15 / n + 0.85 * (
            coalesce(received, 0)
            + sum(if(product_id IN (SELECT source FROM links), 0, score)) OVER () / n
        )
    FROM scores CROSS JOIN size LEFT JOIN (
        SELECT target AS product_id, sum(score * share) AS received
        FROM scores JOIN links ON source = product_id GROUP BY target
    ) USING (product_id)
    WHERE iteration < 20
)
SELECT product_id, score FROM scores WHERE iteration = 20
