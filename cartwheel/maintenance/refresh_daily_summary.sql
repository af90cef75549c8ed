SELECT event_time::DATE AS event_date, event_type, count(*) AS events,
    count(DISTINCT user_id) AS users, coalesce(sum(price), 0)::DECIMAL(22, 2) AS price_sum
FROM (
    SELECT event_time, event_type, user_id, price FROM fact_eventos
    UNION ALL SELECT event_time, event_type, user_id, price FROM valid_rows
)
GROUP BY ALL
