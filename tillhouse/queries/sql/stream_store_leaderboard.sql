WITH weeks AS (
    SELECT date_trunc('week', sale_date)::DATE AS week_start, store_key,
        round(sum(amount), 2)::DOUBLE AS total_revenue, count(*) AS orders_count
    FROM {keyed_sales}
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY total_revenue DESC NULLS LAST, store_key)
        AS position,
    store_key,
    total_revenue,
    orders_count
FROM weeks
QUALIFY position <= 5
