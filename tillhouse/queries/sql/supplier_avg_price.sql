SELECT supplier_key, supplier_name, products_count, avg_product_price
FROM {report_supplier_sales}
