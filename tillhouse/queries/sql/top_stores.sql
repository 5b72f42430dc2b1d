SELECT
    store_key, store_name, store_city, store_country, total_revenue, avg_check,
    store_revenue_rank
FROM {report_store_sales}
ORDER BY store_revenue_rank, store_key
LIMIT 5
