SELECT
    customer_key, customer_email, customer_country, source_sale_id, product_key, date_key,
    sale_total_price,
    if(date_key IS NULL, NULL, dense_rank() OVER days_so_far)::INTEGER AS visit_number,
    if(date_key IS NULL, NULL, round(sum(amount) OVER days_so_far, 2))::DOUBLE AS spend_to_date
FROM {priced_sales} AS sales JOIN wh_customers USING (customer_key)
WINDOW days_so_far AS (PARTITION BY customer_key ORDER BY date_key NULLS LAST)
