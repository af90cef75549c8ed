WITH delays AS (
    SELECT *, if(reason IS NULL, epoch_us(appended_at) - epoch_us(event_time), NULL) AS micros
    FROM checked_messages
)
SELECT date_trunc('hour', appended_at) AS hour_start, count(*) AS messages, count(reason) AS invalid,
    count(*) FILTER (reason IS NULL AND event_time IS NULL) AS untimed,
    count(*) FILTER (micros < 0) AS early,
    count(*) FILTER (micros > 600000000) AS late,
    floor(max(micros) / 1000000)::BIGINT AS max_delay_seconds
FROM delays
GROUP BY ALL
