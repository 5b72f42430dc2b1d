SELECT
    CASE grouping(store_country, store_city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END
        AS level,
    store_country,
    store_city,
    count(*) AS stores,
    sum(orders_count)::BIGINT AS orders_count,
    sum(total_revenue::DECIMAL(38, 2))::DOUBLE AS total_revenue
FROM {report_store_sales}
GROUP BY ROLLUP (store_country, store_city)
HAVING count(*) > 0
