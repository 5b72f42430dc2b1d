SELECT
    year,
    month,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    count(*) AS orders_count,
    {mean_amount} AS avg_order_amount,
    coalesce(lag(total_revenue) OVER (ORDER BY year, month), 0) AS previous_month_revenue,
    round(total_revenue - previous_month_revenue, 2) AS revenue_delta,
    count(*) FILTER (is_staged) AS staged_orders
FROM (SELECT *, year(sale_date) AS year, month(sale_date) AS month FROM {all_sales})
WHERE sale_date IS NOT NULL
GROUP BY year, month
