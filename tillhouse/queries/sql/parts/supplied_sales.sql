SELECT sales.*, wh_suppliers.* EXCLUDE (supplier_key),
    product_price::VARCHAR::DECIMAL(38, 18) AS list_price
FROM {priced_sales} AS sales
JOIN wh_suppliers USING (supplier_key)
JOIN wh_products USING (product_key)
