-- Every export row, typed, with the reason why it is refused. `repaired_time` also accepts a zone
-- straight after the minutes.
WITH texts AS (
    SELECT *,
        trim(replace(event_time, '[UTC]', ''), ' ') AS time_text,
        regexp_replace(time_text, '^(.{10}[T ]\d\d:\d\d)(Z|[+-]\d\d:\d\d)$', '\1:00\2') AS full_text,
        regexp_extract(
            full_text,
            '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)'
                || '(?:(:[0-5]\d(?:\.\d{1,6})?)(?:Z| UTC|([+-])(\d\d):(\d\d))?)?)?$',
            ['day', 'minute', 'second', 'sign', 'zone_hours', 'zone_minutes']
        ) AS part,
        '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number,
        CASE WHEN regexp_full_match(trim(price, ' '), number) THEN trim(price, ' ') END AS price_text
    FROM csv_events
),
typed AS (
    SELECT row_seq, file_name,
        CASE WHEN part.day NOT LIKE '0000%' THEN
            try_cast(
                part.day || ' ' || if(part.minute = '', '00:00', part.minute)
                    || if(part.second = '', ':00', part.second) AS TIMESTAMP
            ) - to_minutes(coalesce(
                try_cast(part.sign || part.zone_hours AS INT) * 60
                    + try_cast(part.sign || part.zone_minutes AS INT),
                0
            ))
        END AS repaired_time,
        CASE WHEN time_text = full_text THEN repaired_time END AS read_time,
        nullif(event_type, '') AS event_type,
        try_cast(regexp_extract(product_id, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS BIGINT) AS product_id,
        CASE WHEN regexp_full_match(trim(category_id, ' '), number)
            THEN try_cast(category_id AS DECIMAL(38, 0)) END AS category_id,
        nullif(category_code, '') AS category_code,
        nullif(brand, '') AS brand,
        try_cast(price_text AS DECIMAL(12, 2)) AS price,
        try_cast(price_text AS DOUBLE) AS unrounded_price,
        try_cast(regexp_extract(user_id, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS BIGINT) AS user_id,
        nullif(user_session, '') AS user_session,
        price_text IS NOT NULL OR regexp_full_match(lower(texts.price), ' *[+-]?(nan|inf|infinity) *')
            AS is_number
    FROM texts
)
SELECT * EXCLUDE (read_time, is_number), read_time AS event_time,
    CASE
        WHEN product_id IS NULL THEN 'bad_product'
        WHEN user_id IS NULL THEN 'bad_user'
        WHEN length(event_type) > 50 OR (is_number AND price IS NULL) THEN 'too_wide'
    END AS later_reason,
    CASE
        WHEN event_type IS NULL THEN 'no_type'
        WHEN read_time IS NULL THEN 'bad_time'
        ELSE later_reason
    END AS reason
FROM typed
