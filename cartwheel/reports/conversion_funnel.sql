WITH viewed AS (
    SELECT user_id, user_session, product_id, min(event_time) AS viewed_at
    FROM session_steps WHERE event_type = 'view' GROUP BY ALL
),
carted AS (
    SELECT user_id, user_session, product_id, min(event_time) AS carted_at
    FROM session_steps JOIN viewed USING (user_id, user_session, product_id)
    WHERE event_type = 'cart' AND event_time >= viewed_at GROUP BY ALL
),
purchased AS (
    SELECT user_id, user_session, product_id, min(event_time) AS purchased_at
    FROM session_steps JOIN carted USING (user_id, user_session, product_id)
    WHERE event_type = 'purchase' AND event_time >= carted_at GROUP BY ALL
)
SELECT coalesce(categoria_principal, 'sin_categoria') AS category, count(*) AS viewed,
    count(carted_at) AS carted, count(purchased_at) AS purchased,
    count(purchased_at) / count(*) AS conversion
FROM viewed
LEFT JOIN carted USING (user_id, user_session, product_id)
LEFT JOIN purchased USING (user_id, user_session, product_id)
LEFT JOIN dim_productos USING (product_id)
GROUP BY ALL
