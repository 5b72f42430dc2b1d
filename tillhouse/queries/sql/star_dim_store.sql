SELECT DISTINCT ON (store_key)
    store_key, store_name, store_location, store_city, store_state, store_country, store_phone,
    store_email
FROM {keyed_sales}
ORDER BY ALL NULLS FIRST
