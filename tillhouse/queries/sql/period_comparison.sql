WITH periods AS (
    SELECT grain, date_trunc(grain, sale_date)::DATE AS period_start,
        round(sum(amount), 2)::DOUBLE AS total_revenue
    FROM {dated_sales} AS sales, unnest(['month', 'quarter', 'year']) AS grains(grain)
    GROUP BY ALL
)
SELECT
    this.*,
    coalesce(lag(this.total_revenue) OVER (PARTITION BY this.grain ORDER BY this.period_start), 0)
        AS previous_revenue,
    round(this.total_revenue - previous_revenue, 2) AS revenue_delta,
    earlier.total_revenue AS year_ago_revenue
FROM periods AS this
LEFT JOIN periods AS earlier
    ON earlier.grain = this.grain AND earlier.period_start + INTERVAL 1 YEAR = this.period_start
