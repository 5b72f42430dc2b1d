WITH gaps AS (
    SELECT *,
        sale_date - lag(sale_date) OVER (PARTITION BY customer_key, product_key ORDER BY sale_date)
            AS gap
    FROM (
        SELECT DISTINCT customer_key, product_key, sale_date
        FROM {dated_sales}
        WHERE sale_quantity > 0
    )
)
SELECT
    customer_key,
    product_key,
    count(*) AS purchase_days,
    max(sale_date) AS last_day,
    median(gap)::DOUBLE AS median_gap_days,
    max(gap) AS max_gap_days
FROM gaps
GROUP BY ALL
HAVING count(*) > 1
