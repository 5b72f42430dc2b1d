SELECT
    grouping(product_category, store_country, year) AS rolled_up,
    product_category,
    store_country,
    year,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    count(*) AS orders_count,
    count(DISTINCT customer_key) AS customers
FROM {priced_sales} AS sales
JOIN wh_products USING (product_key)
JOIN wh_stores USING (store_key)
JOIN wh_dates USING (date_key)
GROUP BY CUBE (product_category, store_country, year)
HAVING count(*) > 0
