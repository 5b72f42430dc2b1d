SELECT
    customer_key, sale_customer_id AS source_customer_id, customer_first_name,
    customer_last_name, customer_age, customer_email, customer_country, customer_postal_code,
    customer_pet_type, customer_pet_name, customer_pet_breed
FROM {keyed_sales}
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_key
    ORDER BY
        sale_date DESC NULLS LAST, loaded_at DESC,
        source_customer_id NULLS FIRST, customer_first_name NULLS FIRST,
        customer_last_name NULLS FIRST, customer_age NULLS FIRST, customer_email NULLS FIRST,
        customer_country NULLS FIRST, customer_postal_code NULLS FIRST,
        customer_pet_type NULLS FIRST, customer_pet_name NULLS FIRST,
        customer_pet_breed NULLS FIRST
)
