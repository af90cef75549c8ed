SELECT row_seq, event_time, event_type, product_id, user_id, unrounded_price AS price
FROM valid_rows
ORDER BY row_seq
LIMIT 10
