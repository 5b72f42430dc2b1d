SELECT source_sale_id, customer_key, sale_total_price, customer_country
FROM wh_sales JOIN wh_customers USING (customer_key)
