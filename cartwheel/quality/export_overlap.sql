WITH placed AS (
    SELECT file_name,
        min(file_name) OVER same_event < file_name AS is_resent,
        row_number() OVER (same_event ORDER BY file_name, row_seq) = 1 AS is_first
    FROM valid_rows
    WINDOW same_event AS (
        PARTITION BY event_time, event_type, product_id, user_id, user_session, price
    )
)
SELECT file_name, count(*) AS valid_rows,
    count(*) FILTER (is_first) AS new_events,
    count(*) FILTER (is_resent) AS resent_rows,
    count(*) FILTER (NOT is_first AND NOT is_resent) AS repeated_rows
FROM placed GROUP BY file_name
