SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS events,
    count(*) FILTER (event_type = 'view') AS views,
    count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(22, 2) AS revenue
FROM valid_messages
WHERE event_time IS NOT NULL
GROUP BY ALL
