SELECT
    source_sale_id,
    sale_total_price,
    (SELECT coalesce({mean_amount}, 0) FROM {priced_sales}) AS chain_avg_check
FROM wh_sales
