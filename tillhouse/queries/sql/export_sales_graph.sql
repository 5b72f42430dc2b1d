WITH sales AS (FROM {priced_sales} AS sales SEMI JOIN wh_products USING (product_key)),
links AS (
    SELECT 'bought' AS relation, customer_key AS from_key, *
    FROM sales SEMI JOIN wh_customers USING (customer_key)
    UNION ALL
    SELECT 'sold', store_key, * FROM sales SEMI JOIN wh_stores USING (store_key)
    UNION ALL
    SELECT 'supplied', supplier_key, * FROM sales SEMI JOIN wh_suppliers USING (supplier_key)
)
SELECT
    relation,
    from_key,
    product_key AS to_key,
    count(*) AS sales_count,
    sum(sale_quantity)::BIGINT AS total_quantity,
    round(sum(amount), 2)::DOUBLE AS total_revenue
FROM links
GROUP BY ALL
