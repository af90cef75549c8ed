SELECT row_number() OVER (ORDER BY msg_offset) AS evento_id, event_time, event_type, tipo_interaccion,
    es_compra, product_id, user_id, user_session, price, origen_flujo
FROM enriched_messages
