SELECT
    year(sale_date) AS year,
    month(sale_date) AS month,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    count(*) AS orders_count,
    {mean_amount} AS avg_order_amount
FROM {keyed_sales}
WHERE sale_date IS NOT NULL
GROUP BY ALL
