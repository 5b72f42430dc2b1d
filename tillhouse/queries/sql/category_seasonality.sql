WITH sales AS (
    SELECT product_category, year(sale_date) AS year, month(sale_date) AS month, amount
    FROM {dated_sales} AS sales JOIN wh_products USING (product_key)
),
trading AS (SELECT month, count(DISTINCT year) AS years FROM sales GROUP BY month),
grid AS (
    SELECT product_category, unnest(range(1, 13)) AS month
    FROM (SELECT DISTINCT product_category FROM sales)
),
averages AS (
    SELECT grid.product_category, grid.month, years, coalesce(sum(amount), 0) / years AS avg_revenue
    FROM grid
    JOIN trading USING (month)
    LEFT JOIN sales
        ON sales.month = grid.month
        AND sales.product_category IS NOT DISTINCT FROM grid.product_category
    GROUP BY grid.product_category, grid.month, years
),
levels AS (
    SELECT *, avg(avg_revenue) OVER (PARTITION BY product_category) AS level FROM averages
)
SELECT * EXCLUDE (level), if(abs(level) < 1e-12, NULL, avg_revenue / level) AS seasonal_index
FROM levels
