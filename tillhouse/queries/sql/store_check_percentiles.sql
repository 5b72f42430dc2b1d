WITH stores AS (
    SELECT store_key, count(*) AS n, list(sale_total_price ORDER BY sale_total_price) AS checks
    FROM wh_sales SEMI JOIN wh_stores USING (store_key)
    WHERE sale_total_price IS NOT NULL
    GROUP BY store_key
)
SELECT
    store_key,
    n AS priced_sales,
    checks[(n + 1) // 2] AS median_check,
    checks[(9 * n + 9) // 10] AS p90_check,
    checks[(99 * n + 99) // 100] AS p99_check
FROM stores
