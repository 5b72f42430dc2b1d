SELECT
    source_sale_id,
    sale_quantity,
    sale_total_price,
    rank() OVER (ORDER BY sale_quantity NULLS FIRST) AS rank_from_bottom
FROM wh_sales
