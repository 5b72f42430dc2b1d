WITH days AS (
    SELECT product_key, sale_date, count(*) AS sales,
        first(product_price ORDER BY loaded_at DESC, product_price DESC) AS product_price
    FROM {keyed_sales}
    WHERE sale_date IS NOT NULL AND product_price IS NOT NULL
    GROUP BY product_key, sale_date
),
runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY product_key ORDER BY sale_date)
        - row_number() OVER (PARTITION BY product_key, product_price ORDER BY sale_date) AS run
    FROM days
)
SELECT
    product_key,
    min(sale_date) AS valid_from,
    lead(min(sale_date)) OVER (PARTITION BY product_key ORDER BY min(sale_date)) AS valid_to,
    product_price,
    sum(sales)::BIGINT AS sales
FROM runs
GROUP BY product_key, product_price, run
