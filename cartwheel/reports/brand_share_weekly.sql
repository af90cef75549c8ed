WITH brands AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, category,
        coalesce(brand_clean, 'sin_marca') AS brand, coalesce(sum(price), 0)::DECIMAL(22, 2) AS revenue
    FROM categorized_facts
    WHERE event_type = 'purchase' AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
    this.revenue / nullif(sum(this.revenue) OVER (PARTITION BY this.week_start, this.category), 0)
        AS share,
    (this.revenue - coalesce(before.revenue, 0))::DECIMAL(22, 2) AS revenue_change
FROM brands this LEFT JOIN brands before
    ON before.week_start = this.week_start - 7 AND before.category = this.category
    AND before.brand = this.brand
