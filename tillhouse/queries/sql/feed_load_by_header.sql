SELECT
    file_id,
    nullif(fields[list_position(names, 'id')], '') AS id,
    nullif(fields[list_position(names, 'sale_date')], '') AS sale_date,
    nullif(fields[list_position(names, 'sale_customer_id')], '') AS sale_customer_id,
    nullif(fields[list_position(names, 'sale_seller_id')], '') AS sale_seller_id,
    nullif(fields[list_position(names, 'sale_product_id')], '') AS sale_product_id,
    nullif(fields[list_position(names, 'sale_quantity')], '') AS sale_quantity,
    nullif(fields[list_position(names, 'sale_total_price')], '') AS sale_total_price,
    nullif(fields[list_position(names, 'customer_first_name')], '') AS customer_first_name,
    nullif(fields[list_position(names, 'customer_last_name')], '') AS customer_last_name,
    nullif(fields[list_position(names, 'customer_age')], '') AS customer_age,
    nullif(fields[list_position(names, 'customer_email')], '') AS customer_email,
    nullif(fields[list_position(names, 'customer_country')], '') AS customer_country,
    nullif(fields[list_position(names, 'customer_postal_code')], '') AS customer_postal_code,
    nullif(fields[list_position(names, 'customer_pet_type')], '') AS customer_pet_type,
    nullif(fields[list_position(names, 'customer_pet_name')], '') AS customer_pet_name,
    nullif(fields[list_position(names, 'customer_pet_breed')], '') AS customer_pet_breed,
    nullif(fields[list_position(names, 'seller_first_name')], '') AS seller_first_name,
    nullif(fields[list_position(names, 'seller_last_name')], '') AS seller_last_name,
    nullif(fields[list_position(names, 'seller_email')], '') AS seller_email,
    nullif(fields[list_position(names, 'seller_country')], '') AS seller_country,
    nullif(fields[list_position(names, 'seller_postal_code')], '') AS seller_postal_code,
    nullif(fields[list_position(names, 'product_name')], '') AS product_name,
    nullif(fields[list_position(names, 'product_category')], '') AS product_category,
    nullif(fields[list_position(names, 'pet_category')], '') AS pet_category,
    nullif(fields[list_position(names, 'product_price')], '') AS product_price,
    nullif(fields[list_position(names, 'product_quantity')], '') AS product_quantity,
    nullif(fields[list_position(names, 'product_weight')], '') AS product_weight,
    nullif(fields[list_position(names, 'product_color')], '') AS product_color,
    nullif(fields[list_position(names, 'product_size')], '') AS product_size,
    nullif(fields[list_position(names, 'product_brand')], '') AS product_brand,
    nullif(fields[list_position(names, 'product_material')], '') AS product_material,
    nullif(fields[list_position(names, 'product_description')], '') AS product_description,
    nullif(fields[list_position(names, 'product_rating')], '') AS product_rating,
    nullif(fields[list_position(names, 'product_reviews')], '') AS product_reviews,
    nullif(fields[list_position(names, 'product_release_date')], '') AS product_release_date,
    nullif(fields[list_position(names, 'product_expiry_date')], '') AS product_expiry_date,
    nullif(fields[list_position(names, 'store_name')], '') AS store_name,
    nullif(fields[list_position(names, 'store_location')], '') AS store_location,
    nullif(fields[list_position(names, 'store_city')], '') AS store_city,
    nullif(fields[list_position(names, 'store_state')], '') AS store_state,
    nullif(fields[list_position(names, 'store_country')], '') AS store_country,
    nullif(fields[list_position(names, 'store_phone')], '') AS store_phone,
    nullif(fields[list_position(names, 'store_email')], '') AS store_email,
    nullif(fields[list_position(names, 'supplier_name')], '') AS supplier_name,
    nullif(fields[list_position(names, 'supplier_contact')], '') AS supplier_contact,
    nullif(fields[list_position(names, 'supplier_email')], '') AS supplier_email,
    nullif(fields[list_position(names, 'supplier_phone')], '') AS supplier_phone,
    nullif(fields[list_position(names, 'supplier_address')], '') AS supplier_address,
    nullif(fields[list_position(names, 'supplier_city')], '') AS supplier_city,
    nullif(fields[list_position(names, 'supplier_country')], '') AS supplier_country
FROM {feed_rows} AS lines
JOIN {feed_headers} AS headers USING (file_id)
JOIN feed_files USING (file_id)
WHERE line > 1 AND ends_with(file_name, '.csv')
