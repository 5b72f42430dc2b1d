SELECT
    id, sale_date, customer_email, product_name, sale_total_price,
    copies, first_loaded_at, last_loaded_at
FROM (
    SELECT
        * EXCLUDE (loaded_at),
        count(*) AS copies,
        min(loaded_at) AS first_loaded_at,
        max(loaded_at) AS last_loaded_at
    FROM staged_sales
    GROUP BY ALL
)
WHERE copies > 1
