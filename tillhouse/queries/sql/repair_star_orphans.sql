WITH mended_customers AS (
    FROM wh_customers UNION ALL BY NAME
    SELECT DISTINCT customer_key FROM wh_sales ANTI JOIN wh_customers USING (customer_key)
), mended_sellers AS (
    FROM wh_sellers UNION ALL BY NAME
    SELECT DISTINCT seller_key FROM wh_sales ANTI JOIN wh_sellers USING (seller_key)
), mended_products AS (
    FROM wh_products UNION ALL BY NAME
    SELECT product_key, min(supplier_key) AS supplier_key FROM wh_sales
    WHERE product_key NOT IN (SELECT product_key FROM wh_products) GROUP BY ALL
), mended_stores AS (
    FROM wh_stores UNION ALL BY NAME
    SELECT DISTINCT store_key FROM wh_sales ANTI JOIN wh_stores USING (store_key)
), mended_suppliers AS (
    FROM wh_suppliers UNION ALL BY NAME
    SELECT supplier_key FROM (
        SELECT supplier_key FROM wh_sales UNION SELECT supplier_key FROM wh_products
    ) ANTI JOIN wh_suppliers USING (supplier_key)
), mended_dates AS (
    FROM wh_dates UNION ALL BY NAME
    SELECT DISTINCT date_key,
        if(date_key > 9999999, try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE, NULL) AS full_date,
        year(full_date) AS year, month(full_date) AS month
    FROM wh_sales ANTI JOIN wh_dates USING (date_key) WHERE date_key IS NOT NULL
), before AS (
    FROM {dimension_sizes} UNION ALL FROM {build_report_marts}
), after AS (
    WITH wh_customers AS (FROM mended_customers),
    wh_sellers AS (FROM mended_sellers),
    wh_products AS (FROM mended_products),
    wh_stores AS (FROM mended_stores),
    wh_suppliers AS (FROM mended_suppliers),
    wh_dates AS (FROM mended_dates)
    SELECT * FROM {dimension_sizes} UNION ALL SELECT * FROM {build_report_marts}
)
SELECT table_name, before.row_count AS rows_before, after.row_count AS rows_after,
    before.total_revenue AS revenue_before, after.total_revenue AS revenue_after
FROM before JOIN after USING (table_name)
