SELECT
    sale_date,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    coalesce(lag(total_revenue) OVER (ORDER BY sale_date), 0) AS previous_revenue,
    round(total_revenue - previous_revenue, 2) AS revenue_delta
FROM {dated_sales}
GROUP BY sale_date
