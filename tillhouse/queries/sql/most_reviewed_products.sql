SELECT
    product_key, product_name, product_category, reviews_count, avg_rating,
    rank() OVER (ORDER BY reviews_count DESC) AS reviews_rank
FROM {product_ratings}
WHERE reviews_count IS NOT NULL
QUALIFY reviews_rank <= 10
