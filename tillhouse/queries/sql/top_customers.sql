SELECT
    customer_key, customer_first_name, customer_last_name, customer_email, total_purchases,
    orders_count, customer_revenue_rank
FROM {report_customer_sales}
ORDER BY customer_revenue_rank, customer_key
LIMIT 10
