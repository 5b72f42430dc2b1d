SELECT DISTINCT ON (supplier_key)
    supplier_key, supplier_name, supplier_contact, supplier_email, supplier_phone,
    supplier_address, supplier_city, supplier_country
FROM {keyed_sales}
ORDER BY ALL NULLS FIRST
