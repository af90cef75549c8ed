WITH active AS (
    SELECT DISTINCT user_id FROM fact_eventos
    WHERE event_time >= TIMESTAMP '2025-03-01' AND user_id IS NOT NULL
)
SELECT f.* REPLACE (
        active.user_id AS user_id,
        if(f.user_id IS NULL OR active.user_id IS NOT NULL, user_session, NULL) AS user_session
    ),
    known.user_id IS NOT NULL AS user_known
FROM fact_eventos f
LEFT JOIN active ON active.user_id = f.user_id
LEFT JOIN dim_usuarios known ON known.user_id = active.user_id
