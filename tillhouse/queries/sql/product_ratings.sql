SELECT product_key, product_name, product_category, avg_rating, reviews_count
FROM {report_product_sales}
