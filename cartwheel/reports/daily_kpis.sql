WITH timed AS (
    SELECT *, min(event_time) OVER (PARTITION BY user_id)::DATE AS first_day
    FROM fact_eventos WHERE event_time IS NOT NULL
)
SELECT event_time::DATE AS event_date, count(*) AS events,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyers,
    count(DISTINCT user_id) FILTER (event_time::DATE = first_day) AS new_users,
    count(DISTINCT (user_id, user_session)) FILTER (user_id IS NOT NULL AND user_session <> '')
        AS sessions,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(22, 2) AS revenue
FROM timed
GROUP BY ALL
