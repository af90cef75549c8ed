WITH days AS (
    SELECT DISTINCT user_id, event_time::DATE AS day
    FROM fact_eventos WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT event_date,
    count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT day AS event_date FROM days)
JOIN days ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
