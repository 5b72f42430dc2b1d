SELECT
    source_sale_id,
    store_key,
    sale_total_price,
    round(sum(amount) OVER (PARTITION BY store_key), 2)::DOUBLE AS store_revenue
FROM {priced_sales}
