SELECT
    min(product_key) AS article_key,
    count(*) AS offers,
    count(DISTINCT supplier_key) AS suppliers,
    min(product_price) AS min_price,
    max(product_price) AS max_price,
    first(supplier_key ORDER BY product_price, supplier_key) AS cheapest_supplier_key
FROM wh_products
WHERE product_name IS NOT NULL AND product_price IS NOT NULL
GROUP BY list_transform(
    [product_name, product_category, product_brand, product_material, product_color, product_size],
    lambda text: lower(trim(text, ' '))
)
HAVING suppliers > 1
