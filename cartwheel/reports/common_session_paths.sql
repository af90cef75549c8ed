WITH changes AS (
    SELECT * FROM fact_eventos
    WHERE user_id IS NOT NULL AND user_session <> '' AND event_time IS NOT NULL
        AND event_type IS NOT NULL
    QUALIFY event_type IS DISTINCT FROM
        lag(event_type) OVER (PARTITION BY user_id, user_session ORDER BY event_time, evento_id)
),
paths AS (
    SELECT string_agg(event_type, '>' ORDER BY event_time, evento_id) AS path
    FROM changes GROUP BY user_id, user_session
)
SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INT AS position, path, count(*) AS sessions,
    count(*) / (SELECT count(*) FROM paths) AS share
FROM paths
GROUP BY path
QUALIFY position <= 100
