SELECT store_key, store_name, store_city, store_country, orders_count, avg_check
FROM {report_store_sales}
