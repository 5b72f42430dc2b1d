WITH products AS (
    SELECT product_key, round(sum(amount), 2) AS revenue
    FROM {priced_sales} AS sales SEMI JOIN wh_products USING (product_key)
    GROUP BY product_key
    HAVING revenue > 0
),
running AS (
    SELECT *, row_number() OVER best_first AS position, sum(revenue) OVER best_first AS reached,
        sum(revenue) OVER () AS whole
    FROM products
    WINDOW best_first AS (ORDER BY revenue DESC, product_key)
)
SELECT
    product_key,
    revenue::DOUBLE AS total_revenue,
    position,
    reached / whole AS cumulative_share,
    CASE
        WHEN (reached - revenue) * 100 < whole * 80 THEN 'A'
        WHEN (reached - revenue) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM running
