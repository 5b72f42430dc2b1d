WITH visits AS (
    SELECT (date_key // 10000)::INTEGER AS year, (date_key // 100 % 100)::INTEGER AS month,
        customer_key
    FROM (FROM wh_sales UNION ALL BY NAME FROM {star_fact_sales})
    WHERE date_key IS NOT NULL
)
SELECT CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
    year, month, count(DISTINCT customer_key) AS customers
FROM visits
GROUP BY ROLLUP (year, month)
HAVING customers > 0
