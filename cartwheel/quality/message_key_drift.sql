WITH members AS (
    SELECT msg_offset, appended_at, member.key, arg_max(member.type, member.id) AS type
    FROM json_objects, json_each(body) AS member
    GROUP BY ALL
)
SELECT appended_at::DATE AS arrival_date, key AS key_name,
    CASE
        WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN type = 'VARCHAR' THEN 'string'
        ELSE lower(type)
    END AS json_type,
    count(*) AS messages, min(msg_offset) AS first_offset,
    key IN (
        'event_time', 'event_type', 'product_id', 'category_id', 'category_code', 'brand', 'price',
        'user_id', 'user_session'
    ) AS expected
FROM members
GROUP BY ALL
