WITH counted AS (
    SELECT *,
        count(*) OVER (
            PARTITION BY user_id ORDER BY epoch_us(event_time)
            RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING
        ) AS in_minute
    FROM fact_eventos WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, max(in_minute) AS peak_events,
    first(event_time ORDER BY in_minute DESC, event_time) AS peak_start, count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases
FROM counted
GROUP BY user_id
HAVING peak_events >= 20
