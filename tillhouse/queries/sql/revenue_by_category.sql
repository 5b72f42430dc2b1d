SELECT
    product_category,
    count(*) AS products,
    sum(total_quantity)::BIGINT AS total_quantity,
    max(category_revenue) AS total_revenue
FROM {report_product_sales}
GROUP BY product_category
