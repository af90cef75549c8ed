WITH RECURSIVE items AS (
    SELECT DISTINCT user_id, user_session, category_code AS code
    FROM categorized_facts
    WHERE event_type IN ('cart', 'purchase') AND user_id IS NOT NULL AND user_session <> ''
        AND category_code NOT IN ('', 'sin_categoria')
),
overall AS (SELECT count(DISTINCT (user_id, user_session)) AS n FROM items),
held AS (
    SELECT user_id, user_session, [code] AS categories FROM items
    UNION ALL
    SELECT user_id, user_session, list_append(categories, code) AS longer
    FROM held JOIN items USING (user_id, user_session)
    WHERE code > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) >= greatest(2, (SELECT n FROM overall) / 5000)
)
SELECT categories, count(*) AS baskets, count(*) / (SELECT n FROM overall) AS support
FROM held
WHERE len(categories) > 1
GROUP BY categories
