WITH stored AS (
    SELECT 'customer' AS dimension, customer_key AS key FROM wh_customers
    UNION ALL
    SELECT 'seller', seller_key FROM wh_sellers
    UNION ALL
    SELECT 'product', product_key FROM wh_products
    UNION ALL
    SELECT 'store', store_key FROM wh_stores
    UNION ALL
    SELECT 'supplier', supplier_key FROM wh_suppliers
    UNION ALL
    SELECT 'date', date_key::VARCHAR FROM wh_dates
),
dimensions AS (
    SELECT unnest(['customer', 'seller', 'product', 'store', 'supplier', 'date']) AS dimension
),
used AS (
    SELECT dimension, amount, CASE dimension
        WHEN 'customer' THEN customer_key
        WHEN 'seller' THEN seller_key
        WHEN 'product' THEN product_key
        WHEN 'store' THEN store_key
        WHEN 'supplier' THEN supplier_key
        ELSE date_key::VARCHAR
    END AS key
    FROM {priced_sales} AS sales, dimensions
),
lost AS (SELECT *, 1 AS sale FROM used ANTI JOIN stored USING (dimension, key)),
unused AS (FROM stored ANTI JOIN used USING (dimension, key))
SELECT
    dimension,
    count(sale) - count(key) AS null_key_sales,
    count(key) AS orphan_sales,
    count(DISTINCT key) AS orphan_keys,
    coalesce(round(sum(amount), 2), 0)::DOUBLE AS lost_revenue,
    (SELECT count(key) FROM unused WHERE unused.dimension = dimensions.dimension) AS unused_rows
FROM dimensions LEFT JOIN lost USING (dimension)
GROUP BY dimension
