-- Each staged sale once per entity, with the entity's hashed key and the parts it was made from.
WITH sales AS {keyed_sales}
SELECT 'customer' AS entity, customer_key AS entity_key, [
    customer_email, customer_first_name, customer_last_name, customer_country, customer_pet_name
] AS parts FROM sales
UNION ALL
SELECT 'seller', seller_key, [
    seller_email, seller_first_name, seller_last_name, seller_country
] FROM sales
UNION ALL
SELECT 'product', product_key, [
    product_name, product_category, product_brand, product_material, product_color,
    product_size, supplier_email
] FROM sales
UNION ALL
SELECT 'store', store_key, [
    store_name, store_email, store_phone, store_city, store_country
] FROM sales
UNION ALL
SELECT 'supplier', supplier_key, [
    supplier_name, supplier_email, supplier_phone, supplier_country
] FROM sales
