WITH products AS (
    SELECT
        product_key, product_name, product_category,
        sum(sale_quantity)::BIGINT AS total_quantity,
        round(sum(amount), 2)::DOUBLE AS total_revenue,
        count(*) AS sales_count,
        max(round(product_rating::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE) AS avg_rating,
        max(product_reviews) AS reviews_count
    FROM {priced_sales} AS sales JOIN wh_products USING (product_key)
    GROUP BY ALL
)
SELECT
    *,
    rank() OVER (ORDER BY total_quantity DESC NULLS LAST) AS product_sales_rank,
    (sum(total_revenue::DECIMAL(38, 2)) OVER (PARTITION BY product_category))::DOUBLE
        AS category_revenue
FROM products
