-- Every message, typed, with the reason why it is refused. Numbers are cut from the text, because
-- the JSON functions would send fractions through a double.
WITH members AS (
    SELECT msg_offset, member.key,
        arg_max(member.type, member.id) AS type,
        arg_max_null(member.value ->> '$', member.id) AS text,
        any_value(body) AS body
    FROM json_objects, json_each(body) AS member
    GROUP BY msg_offset, member.key
),
sent AS (
    SELECT msg_offset, key, type,
        CASE WHEN type = 'VARCHAR' THEN text END AS string,
        CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN regexp_extract_all(body, '"' || key || '"\s*:\s*([-+.\deE]+)', 1)[-1] END AS number,
        coalesce(number, CASE WHEN regexp_full_match(string, '[+-]?\d+') THEN string END) AS id
    FROM members
    WHERE key IN (
        'event_time', 'event_type', 'product_id', 'category_id', 'category_code', 'brand', 'price',
        'user_id', 'user_session'
    )
),
fields AS (
    SELECT msg_offset,
        list(key) AS keys,
        coalesce(list(key) FILTER (type <> 'NULL'), []) AS filled,
        regexp_extract(
            trim(max(string) FILTER (key = 'event_time'), ' '),
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)'
                || '(?:(:[0-5]\d(?:\.\d{1,6})?)(?:Z| UTC|[+-]\d\d:\d\d)?)?)?$',
            ['day', 'minute', 'second']
        ) AS part,
        max(string) FILTER (key = 'event_type') AS event_type,
        try_cast(max(id) FILTER (key = 'product_id') AS BIGINT) AS product_id,
        try_cast(max(id) FILTER (key = 'category_id') AS DECIMAL(38, 0)) AS category_id,
        max(string) FILTER (key = 'category_code') AS category_code,
        max(string) FILTER (key = 'brand') AS brand,
        try_cast(max(number) FILTER (key = 'price') AS DECIMAL(12, 2)) AS price,
        try_cast(max(number) FILTER (key = 'price') AS DOUBLE) AS unrounded_price,
        try_cast(max(id) FILTER (key = 'user_id') AS BIGINT) AS user_id,
        max(string) FILTER (key = 'user_session') AS user_session
    FROM sent
    GROUP BY msg_offset
)
SELECT * EXCLUDE (body, keys, filled, part),
    CASE WHEN part.day NOT LIKE '0000%' THEN try_cast(
        part.day || ' ' || if(part.minute = '', '00:00', part.minute)
            || if(part.second = '', ':00', part.second) AS TIMESTAMP
    ) END AS event_time,
    CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN NOT list_has_all(
            coalesce(keys, []),
            ['event_time', 'event_type', 'product_id', 'price', 'user_id', 'user_session']
        ) THEN 'missing_key'
        WHEN product_id IS NULL OR user_id IS NULL THEN 'bad_id'
        WHEN event_time IS NULL AND 'event_time' IN filled THEN 'bad_time'
        WHEN price IS NULL AND 'price' IN filled THEN 'bad_price'
        WHEN length(event_type) > 50
            OR (event_type IS NULL AND 'event_type' IN filled)
            OR (category_id IS NULL AND 'category_id' IN filled)
            OR (category_code IS NULL AND 'category_code' IN filled)
            OR (brand IS NULL AND 'brand' IN filled)
            OR (user_session IS NULL AND 'user_session' IN filled) THEN 'bad_field'
    END AS reason
FROM json_objects LEFT JOIN fields USING (msg_offset)
