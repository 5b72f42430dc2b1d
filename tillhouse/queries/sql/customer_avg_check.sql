SELECT customer_key, customer_first_name, customer_last_name, orders_count, avg_check
FROM {report_customer_sales}
