SELECT
    supplier_key, supplier_name, supplier_country, total_revenue, avg_product_price,
    supplier_revenue_rank
FROM {report_supplier_sales}
ORDER BY supplier_revenue_rank, supplier_key
LIMIT 5
