WITH batch AS (
    SELECT event_time, event_type, product_id, user_id, user_session, price, count(*) AS batch_copies
    FROM valid_rows GROUP BY ALL
),
stream AS (
    SELECT event_time, event_type, product_id, user_id, nullif(user_session, '') AS token, price,
        count(*) AS stream_copies
    FROM valid_messages GROUP BY ALL
)
SELECT batch.*, stream_copies
FROM batch JOIN stream USING (event_time, event_type, product_id, user_id)
WHERE user_session IS NOT DISTINCT FROM token AND batch.price IS NOT DISTINCT FROM stream.price
