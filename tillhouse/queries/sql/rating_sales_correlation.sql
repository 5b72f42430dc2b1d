SELECT
    if(grouping(product_category) = 1, 'all', 'category') AS level,
    product_category,
    count(*) AS products,
    CASE WHEN count(DISTINCT avg_rating) > 1 AND count(DISTINCT total_quantity) > 1
        THEN corr(avg_rating, total_quantity) ELSE 0
    END AS correlation
FROM {report_product_sales}
WHERE avg_rating IS NOT NULL AND total_quantity IS NOT NULL
GROUP BY ROLLUP (product_category)
