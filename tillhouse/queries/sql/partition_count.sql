SELECT
    source_sale_id,
    customer_key,
    sale_total_price,
    count(*) OVER (PARTITION BY customer_key) AS customer_orders
FROM wh_sales
