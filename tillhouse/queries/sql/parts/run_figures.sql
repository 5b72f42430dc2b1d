-- Rows, null cells and revenue of the stored star and of the six marts that follow from it.
WITH cells (table_name, content, amount) AS (
    SELECT 'fact_sales', to_json(t), sale_total_price FROM wh_sales AS t
    UNION ALL SELECT 'dim_customer', to_json(t), NULL FROM wh_customers AS t
    UNION ALL SELECT 'dim_seller', to_json(t), NULL FROM wh_sellers AS t
    UNION ALL SELECT 'dim_product', to_json(t), NULL FROM wh_products AS t
    UNION ALL SELECT 'dim_store', to_json(t), NULL FROM wh_stores AS t
    UNION ALL SELECT 'dim_supplier', to_json(t), NULL FROM wh_suppliers AS t
    UNION ALL SELECT 'dim_date', to_json(t), NULL FROM wh_dates AS t
    UNION ALL
    SELECT 'report_product_sales', to_json(t), total_revenue FROM {report_product_sales} AS t
    UNION ALL
    SELECT 'report_customer_sales', to_json(t), total_purchases FROM {report_customer_sales} AS t
    UNION ALL
    SELECT 'report_time_sales', to_json(t), total_revenue FROM {report_time_sales} AS t
    UNION ALL
    SELECT 'report_store_sales', to_json(t), total_revenue FROM {report_store_sales} AS t
    UNION ALL
    SELECT 'report_supplier_sales', to_json(t), total_revenue FROM {report_supplier_sales} AS t
    UNION ALL
    SELECT 'report_product_quality', to_json(t), total_revenue FROM {report_product_quality} AS t
)
SELECT
    table_name, count(content) AS row_count,
    coalesce(sum(len(list_filter(json_type(content, '$.*'), lambda kind: kind = 'NULL'))), 0)::BIGINT
        AS null_values,
    round(sum(amount::VARCHAR::DECIMAL(38, 18)), 2)::DOUBLE AS total_revenue
FROM unnest([
    'fact_sales', 'dim_customer', 'dim_seller', 'dim_product', 'dim_store', 'dim_supplier',
    'dim_date', 'report_product_sales', 'report_customer_sales', 'report_time_sales',
    'report_store_sales', 'report_supplier_sales', 'report_product_quality'
]) AS tables (table_name)
LEFT JOIN cells USING (table_name)
GROUP BY table_name
