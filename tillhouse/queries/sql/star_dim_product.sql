SELECT DISTINCT ON (product_key)
    product_key, supplier_key, sale_product_id AS source_product_id, product_name,
    product_category, pet_category, product_price, product_quantity, product_weight,
    product_color, product_size, product_brand, product_material, product_description,
    product_rating, product_reviews, product_release_date, product_expiry_date
FROM {keyed_sales}
ORDER BY ALL NULLS FIRST
