SELECT
    customer_country,
    product_category,
    row_number() OVER (
        PARTITION BY customer_country, product_category
        ORDER BY sum(sale_quantity) DESC NULLS LAST, product_key
    ) AS position,
    product_key,
    product_name,
    sum(sale_quantity)::BIGINT AS total_quantity
FROM wh_sales JOIN wh_products USING (product_key) JOIN wh_customers USING (customer_key)
GROUP BY customer_country, product_category, product_key, product_name
QUALIFY position <= 3
