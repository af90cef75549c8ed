WITH buyers AS (
    SELECT user_id, (DATE '2025-03-31' - max(event_time)::DATE)::INT AS recency_days,
        count(DISTINCT event_time::DATE) AS frequency,
        coalesce(sum(price), 0)::DECIMAL(22, 2) AS monetary
    FROM fact_eventos
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time < TIMESTAMP '2025-03-31'
    GROUP BY user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
