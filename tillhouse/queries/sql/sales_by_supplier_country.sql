SELECT
    supplier_country,
    count(*) AS suppliers,
    sum(orders)::BIGINT AS orders_count,
    sum(revenue)::DOUBLE AS total_revenue
FROM (
    SELECT supplier_key, supplier_country, count(*) AS orders, round(sum(amount), 2) AS revenue
    FROM {supplied_sales}
    GROUP BY ALL
)
GROUP BY supplier_country
