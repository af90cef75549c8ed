WITH counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(back) AS period_start, product_id,
        count(*) AS views
    FROM valid_messages, (VALUES (0), (15), (30), (45)) quarters(back)
    WHERE event_type = 'view' AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT period_start,
    row_number() OVER (PARTITION BY period_start ORDER BY views DESC, product_id)::INT AS position,
    product_id, views
FROM counts
QUALIFY position <= 3
