SELECT
    source_sale_id, full_date, customer_email, customer_country, customer_pet_type, seller_email,
    product_name, product_category, product_price, store_name, store_city, store_country,
    supplier_name, supplier_country, sale_quantity, sale_total_price
FROM wh_sales
LEFT JOIN wh_dates USING (date_key)
LEFT JOIN wh_customers USING (customer_key)
LEFT JOIN wh_sellers USING (seller_key)
LEFT JOIN wh_suppliers USING (supplier_key)
LEFT JOIN wh_products USING (product_key)
LEFT JOIN wh_stores USING (store_key)
