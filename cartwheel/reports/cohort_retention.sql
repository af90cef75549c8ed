WITH weeks AS (
    SELECT user_id, date_trunc('week', event_time)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM fact_eventos WHERE user_id IS NOT NULL AND event_time IS NOT NULL
),
sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
    count(DISTINCT user_id) AS active_users, cohort_size, active_users / cohort_size AS retention
FROM weeks JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
