WITH products AS (SELECT * EXCLUDE (reviews_count) FROM {product_ratings})
SELECT 'highest' AS side, * FROM products WHERE avg_rating = (SELECT max(avg_rating) FROM products)
UNION ALL
SELECT 'lowest', * FROM products WHERE avg_rating = (SELECT min(avg_rating) FROM products)
UNION ALL
SELECT 'unrated', * FROM products WHERE avg_rating IS NULL
