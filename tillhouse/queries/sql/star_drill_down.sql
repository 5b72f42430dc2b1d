SELECT
    store_country, product_brand, count(*) AS orders_count,
    count(DISTINCT customer_key) AS customers,
    sum(sale_quantity)::BIGINT AS total_quantity,
    round(sum(amount), 2)::DOUBLE AS total_revenue
FROM {priced_sales} AS sales
JOIN wh_products USING (product_key)
JOIN wh_customers USING (customer_key)
JOIN wh_stores USING (store_key)
JOIN wh_dates USING (date_key)
WHERE product_category = 'Toy' AND customer_pet_type = 'cat' AND year = 2023 AND quarter = 4
GROUP BY store_country, product_brand
