-- The rows of each dimension, in the columns that list the marts.
SELECT 'wh_customers' AS table_name, count(*) AS row_count, NULL::DOUBLE AS total_revenue
FROM wh_customers
UNION ALL
SELECT 'wh_sellers', count(*), NULL FROM wh_sellers
UNION ALL
SELECT 'wh_products', count(*), NULL FROM wh_products
UNION ALL
SELECT 'wh_stores', count(*), NULL FROM wh_stores
UNION ALL
SELECT 'wh_suppliers', count(*), NULL FROM wh_suppliers
UNION ALL
SELECT 'wh_dates', count(*), NULL FROM wh_dates
