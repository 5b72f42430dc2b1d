SELECT
    year,
    month,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    count(*) AS orders_count,
    {mean_amount} AS avg_order_amount,
    coalesce(lag(total_revenue) OVER (ORDER BY year NULLS FIRST, month NULLS FIRST), 0)
        AS previous_month_revenue,
    round(total_revenue - previous_month_revenue, 2) AS revenue_delta
FROM {priced_sales} AS sales JOIN wh_dates USING (date_key)
GROUP BY year, month
