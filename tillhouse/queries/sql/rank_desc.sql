SELECT
    source_sale_id,
    sale_total_price,
    rank() OVER (ORDER BY sale_total_price DESC NULLS LAST) AS rank_from_top
FROM wh_sales
