WITH sales AS (
    SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_key))::DATE
        AS cohort_month
    FROM {dated_sales}
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_key) AS size FROM sales GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, sale_date) AS months_since,
    count(DISTINCT customer_key) AS customers,
    count(DISTINCT customer_key) / max(size) AS retention,
    round(sum(amount), 2)::DOUBLE AS total_revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY ALL
