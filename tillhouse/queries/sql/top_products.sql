SELECT
    product_key, product_name, product_category, total_quantity, total_revenue,
    product_sales_rank
FROM {report_product_sales}
ORDER BY product_sales_rank, product_key
LIMIT 10
