SELECT year, month, orders_count, avg_order_amount
FROM {report_time_sales}
