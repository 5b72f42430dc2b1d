SELECT
    CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
    year,
    month,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    count(*) AS orders_count,
    {mean_amount} AS avg_order_amount
FROM (SELECT amount, year(sale_date) AS year, month(sale_date) AS month FROM {dated_sales})
GROUP BY ROLLUP (year, month)
HAVING count(*) > 0
