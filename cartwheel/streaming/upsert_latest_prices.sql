WITH latest AS (
    SELECT product_id, price, event_time FROM valid_messages
    WHERE event_time IS NOT NULL AND price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, msg_offset DESC) = 1
)
SELECT coalesce(p.product_id, latest.product_id) AS product_id,
    coalesce(latest.price, p.price) AS price, event_time AS priced_at,
    CASE WHEN p.product_id IS NULL THEN 'inserted' WHEN event_time IS NULL THEN 'kept' ELSE 'updated' END
        AS action
FROM dim_productos p FULL JOIN latest ON latest.product_id = p.product_id
