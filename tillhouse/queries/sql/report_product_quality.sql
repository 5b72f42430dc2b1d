SELECT
    product_key, product_name, product_category,
    avg_rating, reviews_count, total_quantity, total_revenue,
    rank() OVER (ORDER BY avg_rating DESC NULLS LAST) AS highest_rating_rank,
    rank() OVER (ORDER BY avg_rating NULLS FIRST) AS lowest_rating_rank,
    rank() OVER (ORDER BY reviews_count DESC NULLS LAST) AS reviews_rank,
    (SELECT correlation FROM {rating_sales_correlation} WHERE level = 'all')
        AS rating_sales_correlation
FROM {report_product_sales}
