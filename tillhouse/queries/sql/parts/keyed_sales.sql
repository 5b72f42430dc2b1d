-- The staged sales with their keys, and the amount paid as the decimal that it prints as.
SELECT
    *,
    sha256(concat_ws('||',
        customer_email, customer_first_name, customer_last_name, customer_country,
        customer_pet_name
    )) AS customer_key,
    sha256(concat_ws('||',
        seller_email, seller_first_name, seller_last_name, seller_country
    )) AS seller_key,
    sha256(concat_ws('||',
        product_name, product_category, product_brand, product_material, product_color,
        product_size, supplier_email
    )) AS product_key,
    sha256(concat_ws('||',
        store_name, store_email, store_phone, store_city, store_country
    )) AS store_key,
    sha256(concat_ws('||',
        supplier_name, supplier_email, supplier_phone, supplier_country
    )) AS supplier_key,
    strftime(sale_date, '%Y%m%d')::INTEGER AS date_key,
    sale_total_price::VARCHAR::DECIMAL(38, 18) AS amount
FROM staged_sales
