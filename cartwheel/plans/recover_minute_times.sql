SELECT row_seq, repaired_time AS event_time, event_type, product_id, user_id, user_session, price
FROM checked_rows
WHERE reason = 'bad_time' AND repaired_time IS NOT NULL AND later_reason IS NULL
