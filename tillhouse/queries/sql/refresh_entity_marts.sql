-- A full rebuild from the star with the staged sales merged in.
WITH sales AS MATERIALIZED (FROM wh_sales UNION ALL BY NAME FROM {star_fact_sales}),
customers AS MATERIALIZED (
    FROM wh_customers
    UNION ALL FROM {star_dim_customer} AS added ANTI JOIN wh_customers USING (customer_key)
),
products AS MATERIALIZED (
    FROM wh_products
    UNION ALL FROM {star_dim_product} AS added ANTI JOIN wh_products USING (product_key)
),
stores AS MATERIALIZED (
    FROM wh_stores UNION ALL FROM {star_dim_store} AS added ANTI JOIN wh_stores USING (store_key)
),
suppliers AS MATERIALIZED (
    FROM wh_suppliers
    UNION ALL FROM {star_dim_supplier} AS added ANTI JOIN wh_suppliers USING (supplier_key)
)
SELECT * FROM (
    WITH wh_sales AS (FROM sales), wh_customers AS (FROM customers), wh_products AS (FROM products),
    wh_stores AS (FROM stores), wh_suppliers AS (FROM suppliers)
    SELECT 'report_product_sales', product_key, total_revenue, sales_count, avg_rating,
        product_sales_rank
    FROM {report_product_sales}
    UNION ALL
    SELECT 'report_customer_sales', customer_key, total_purchases, orders_count, avg_check,
        customer_revenue_rank
    FROM {report_customer_sales}
    UNION ALL
    SELECT 'report_store_sales', store_key, total_revenue, orders_count, avg_check,
        store_revenue_rank
    FROM {report_store_sales}
    UNION ALL
    SELECT 'report_supplier_sales', supplier_key, total_revenue, products_count, avg_product_price,
        supplier_revenue_rank
    FROM {report_supplier_sales}
    UNION ALL
    SELECT 'report_product_quality', product_key, total_revenue, reviews_count, avg_rating,
        highest_rating_rank
    FROM {report_product_quality}
) AS marts (table_name, entity_key, total_revenue, mart_count, mart_average, mart_rank)
