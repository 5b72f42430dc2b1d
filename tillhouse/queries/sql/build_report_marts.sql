WITH marts AS (
    SELECT 'report_product_sales' AS table_name, count(*) AS row_count,
        sum(total_revenue::DECIMAL(38, 2)) AS revenue
    FROM {report_product_sales}
    UNION ALL
    SELECT 'report_customer_sales', count(*), sum(total_purchases::DECIMAL(38, 2))
    FROM {report_customer_sales}
    UNION ALL
    SELECT 'report_time_sales', count(*), sum(total_revenue::DECIMAL(38, 2))
    FROM {report_time_sales}
    UNION ALL
    SELECT 'report_store_sales', count(*), sum(total_revenue::DECIMAL(38, 2))
    FROM {report_store_sales}
    UNION ALL
    SELECT 'report_supplier_sales', count(*), sum(total_revenue::DECIMAL(38, 2))
    FROM {report_supplier_sales}
    UNION ALL
    SELECT 'report_product_quality', count(*), sum(total_revenue::DECIMAL(38, 2))
    FROM {report_product_quality}
)
SELECT table_name, row_count, revenue::DOUBLE AS total_revenue FROM marts
