WITH marked AS (
    SELECT *,
        event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE
            AS after_break
    FROM valid_messages WHERE event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM marked
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(22, 2) AS revenue
FROM numbered
GROUP BY user_id, visit
