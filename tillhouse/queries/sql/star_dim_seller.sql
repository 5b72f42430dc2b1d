SELECT DISTINCT ON (seller_key)
    seller_key, sale_seller_id AS source_seller_id, seller_first_name, seller_last_name,
    seller_email, seller_country, seller_postal_code
FROM {keyed_sales}
ORDER BY ALL NULLS FIRST
