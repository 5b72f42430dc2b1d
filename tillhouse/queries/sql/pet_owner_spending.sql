SELECT
    customer_pet_type,
    age_group,
    pet_category,
    count(DISTINCT customer_key) AS customers,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY customer_pet_type, age_group) AS order_share
FROM {priced_sales} AS sales
JOIN wh_products USING (product_key)
JOIN (
    SELECT *, if(customer_age BETWEEN 0 AND 119, customer_age // 10 * 10, NULL) AS age_group
    FROM wh_customers
) AS owners USING (customer_key)
GROUP BY customer_pet_type, age_group, pet_category
