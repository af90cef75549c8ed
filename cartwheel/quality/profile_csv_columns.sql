WITH judged AS (
    SELECT raw.*,
        [
            if(typed.event_time IS NULL, 'event_time', NULL),
            if(typed.product_id IS NULL, 'product_id', NULL),
            if(typed.category_id IS NULL, 'category_id', NULL),
            if(typed.unrounded_price IS NULL, 'price', NULL),
            if(typed.user_id IS NULL, 'user_id', NULL)
        ] AS unread
    FROM csv_events raw JOIN checked_rows typed USING (row_seq)
)
SELECT file_name, field_name, count(*) AS row_count,
    count(*) FILTER (coalesce(value, '') = '') AS missing,
    count(*) FILTER (value <> '' AND list_contains(unread, field_name)) AS unreadable,
    count(DISTINCT nullif(value, '')) AS distinct_values,
    coalesce(max(length(value)), 0)::INT AS max_length
FROM judged UNPIVOT INCLUDE NULLS (value FOR field_name IN (
    event_time, event_type, product_id, category_id, category_code, brand, price, user_id, user_session
))
GROUP BY ALL
