SELECT
    source_sale_id, wh_sales.supplier_key, product_key, sale_total_price,
    supplier_name, product_price
FROM wh_sales JOIN wh_suppliers USING (supplier_key) JOIN wh_products USING (product_key)
