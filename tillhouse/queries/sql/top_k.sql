SELECT
    source_sale_id,
    store_key,
    sale_total_price,
    rank() OVER (ORDER BY sale_total_price DESC NULLS LAST) AS place
FROM wh_sales
QUALIFY place <= 100
