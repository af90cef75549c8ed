SELECT msg_offset, event_time, event_type, product_id, user_id
FROM valid_messages m
WHERE NOT EXISTS (
    FROM valid_messages earlier
    WHERE earlier.payload = m.payload AND earlier.msg_offset < m.msg_offset
        AND abs(epoch_us(earlier.appended_at) - epoch_us(m.appended_at)) <= 3600000000
)
