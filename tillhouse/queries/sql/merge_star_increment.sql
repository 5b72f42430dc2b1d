WITH sales AS {keyed_sales},
growth AS (
    SELECT 'wh_sales' AS table_name, count(*) AS rows_before,
        (SELECT count(*) FROM sales) AS rows_added
    FROM wh_sales
    UNION ALL
    SELECT 'wh_customers', count(*), (
        SELECT count(*)
        FROM (SELECT customer_key FROM sales EXCEPT SELECT customer_key FROM wh_customers)
    ) FROM wh_customers
    UNION ALL
    SELECT 'wh_sellers', count(*), (
        SELECT count(*)
        FROM (SELECT seller_key FROM sales EXCEPT SELECT seller_key FROM wh_sellers)
    ) FROM wh_sellers
    UNION ALL
    SELECT 'wh_products', count(*), (
        SELECT count(*)
        FROM (SELECT product_key FROM sales EXCEPT SELECT product_key FROM wh_products)
    ) FROM wh_products
    UNION ALL
    SELECT 'wh_stores', count(*), (
        SELECT count(*)
        FROM (SELECT store_key FROM sales EXCEPT SELECT store_key FROM wh_stores)
    ) FROM wh_stores
    UNION ALL
    SELECT 'wh_suppliers', count(*), (
        SELECT count(*)
        FROM (SELECT supplier_key FROM sales EXCEPT SELECT supplier_key FROM wh_suppliers)
    ) FROM wh_suppliers
    UNION ALL
    SELECT 'wh_dates', count(*), (
        SELECT count(*)
        FROM (SELECT date_key FROM sales EXCEPT SELECT date_key FROM wh_dates)
    ) FROM wh_dates
)
SELECT *, rows_before + rows_added AS rows_after FROM growth
