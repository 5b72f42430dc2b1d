-- The dimension rows that merging the staged sales adds, each as one text.
SELECT 'wh_customers' AS table_name, added.customer_key::VARCHAR AS key, to_json(added)::VARCHAR AS content
FROM {star_dim_customer} AS added ANTI JOIN wh_customers AS stored
    ON added.customer_key IS NOT DISTINCT FROM stored.customer_key
UNION ALL
SELECT 'wh_sellers' AS table_name, added.seller_key::VARCHAR AS key, to_json(added)::VARCHAR AS content
FROM {star_dim_seller} AS added ANTI JOIN wh_sellers AS stored
    ON added.seller_key IS NOT DISTINCT FROM stored.seller_key
UNION ALL
SELECT 'wh_products' AS table_name, added.product_key::VARCHAR AS key, to_json(added)::VARCHAR AS content
FROM {star_dim_product} AS added ANTI JOIN wh_products AS stored
    ON added.product_key IS NOT DISTINCT FROM stored.product_key
UNION ALL
SELECT 'wh_stores' AS table_name, added.store_key::VARCHAR AS key, to_json(added)::VARCHAR AS content
FROM {star_dim_store} AS added ANTI JOIN wh_stores AS stored
    ON added.store_key IS NOT DISTINCT FROM stored.store_key
UNION ALL
SELECT 'wh_suppliers' AS table_name, added.supplier_key::VARCHAR AS key, to_json(added)::VARCHAR AS content
FROM {star_dim_supplier} AS added ANTI JOIN wh_suppliers AS stored
    ON added.supplier_key IS NOT DISTINCT FROM stored.supplier_key
UNION ALL
SELECT 'wh_dates' AS table_name, added.date_key::VARCHAR AS key, to_json(added)::VARCHAR AS content
FROM {star_dim_date} AS added ANTI JOIN wh_dates AS stored
    ON added.date_key IS NOT DISTINCT FROM stored.date_key
