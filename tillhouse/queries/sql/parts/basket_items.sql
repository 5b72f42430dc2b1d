SELECT DISTINCT
    dense_rank() OVER (ORDER BY customer_key, store_key, date_key) AS basket,
    product_key
FROM wh_sales
WHERE date_key IS NOT NULL
