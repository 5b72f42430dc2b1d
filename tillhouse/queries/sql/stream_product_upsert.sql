SELECT
    product_key, supplier_key, sale_product_id AS source_product_id, product_name,
    product_category, pet_category, product_price, product_quantity, product_weight,
    product_color, product_size, product_brand, product_material, product_description,
    product_rating, product_reviews, product_release_date, product_expiry_date,
    sale_date AS last_sale_date
FROM {keyed_sales}
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_key
    ORDER BY
        sale_date DESC NULLS LAST, loaded_at DESC,
        supplier_key NULLS FIRST, source_product_id NULLS FIRST, product_name NULLS FIRST,
        product_category NULLS FIRST, pet_category NULLS FIRST, product_price NULLS FIRST,
        product_quantity NULLS FIRST, product_weight NULLS FIRST, product_color NULLS FIRST,
        product_size NULLS FIRST, product_brand NULLS FIRST, product_material NULLS FIRST,
        product_description NULLS FIRST, product_rating NULLS FIRST,
        product_reviews NULLS FIRST, product_release_date NULLS FIRST,
        product_expiry_date NULLS FIRST
)
