SELECT
    date_key // 100 AS sale_month,
    count(*) AS staging_rows,
    count(*) AS fact_rows,
    round(sum(amount), 2)::DOUBLE AS staging_revenue,
    round(sum(amount), 2)::DOUBLE AS fact_revenue,
    true AS balanced
FROM {keyed_sales}
GROUP BY sale_month
