SELECT 'wh_sales' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE wh_sales)) AS column_count
FROM wh_sales
UNION ALL
SELECT 'wh_customers', count(*), (SELECT count(*) FROM (DESCRIBE wh_customers)) FROM wh_customers
UNION ALL
SELECT 'wh_sellers', count(*), (SELECT count(*) FROM (DESCRIBE wh_sellers)) FROM wh_sellers
UNION ALL
SELECT 'wh_products', count(*), (SELECT count(*) FROM (DESCRIBE wh_products)) FROM wh_products
UNION ALL
SELECT 'wh_stores', count(*), (SELECT count(*) FROM (DESCRIBE wh_stores)) FROM wh_stores
UNION ALL
SELECT 'wh_suppliers', count(*), (SELECT count(*) FROM (DESCRIBE wh_suppliers)) FROM wh_suppliers
UNION ALL
SELECT 'wh_dates', count(*), (SELECT count(*) FROM (DESCRIBE wh_dates)) FROM wh_dates
