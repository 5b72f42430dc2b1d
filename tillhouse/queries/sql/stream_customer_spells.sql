WITH gaps AS (
    SELECT customer_key, sale_date, amount,
        sale_date - lag(sale_date) OVER (PARTITION BY customer_key ORDER BY sale_date) AS gap
    FROM {keyed_sales}
    WHERE sale_date IS NOT NULL
),
spells AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY customer_key ORDER BY sale_date)
        AS spell
    FROM gaps
)
SELECT
    customer_key,
    min(sale_date) AS first_day,
    max(sale_date) AS last_day,
    count(*) AS orders_count,
    round(sum(amount), 2)::DOUBLE AS total_revenue
FROM spells
GROUP BY customer_key, spell
