WITH sales AS (
    SELECT source_sale_id, product_key, store_key, sale_quantity, sale_total_price,
        sale_total_price / sale_quantity AS unit_price
    FROM wh_sales
    WHERE sale_quantity > 0 AND sale_total_price > 0
),
usual AS (
    SELECT product_key, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS usual_price
    FROM sales
    GROUP BY product_key
    HAVING count(*) >= 5
)
SELECT *
FROM sales JOIN usual USING (product_key)
WHERE round(unit_price / usual_price, 13) > 5 OR round(usual_price / unit_price, 13) > 5
