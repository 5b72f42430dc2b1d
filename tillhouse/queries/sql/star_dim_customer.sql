SELECT DISTINCT ON (customer_key)
    customer_key, sale_customer_id AS source_customer_id, customer_first_name,
    customer_last_name, customer_age, customer_email, customer_country, customer_postal_code,
    customer_pet_type, customer_pet_name, customer_pet_breed
FROM {keyed_sales}
ORDER BY ALL NULLS FIRST
