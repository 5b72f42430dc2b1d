WITH customers AS (
    SELECT
        customer_key,
        max(max(sale_date)) OVER () - max(sale_date) AS recency_days,
        count(DISTINCT sale_date) AS visits,
        coalesce(round(sum(amount), 2)::DOUBLE, 0) AS spend
    FROM {dated_sales}
    GROUP BY customer_key
)
SELECT
    *,
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY visits) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS spend_score
FROM customers
