SELECT *, count(*) OVER same_event AS copies
FROM fact_eventos
WINDOW same_event AS (PARTITION BY event_time, event_type, product_id, user_id, user_session, price)
QUALIFY evento_id = min(evento_id) OVER same_event
