SELECT DISTINCT ON (customer_key)
    customer_key, date_key, store_key, source_sale_id, sale_total_price
FROM wh_sales
ORDER BY customer_key, date_key NULLS LAST, store_key, source_sale_id NULLS FIRST,
    sale_total_price NULLS FIRST
