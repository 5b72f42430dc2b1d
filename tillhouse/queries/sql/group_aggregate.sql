SELECT
    store_key,
    supplier_key,
    sum(sale_quantity)::BIGINT AS total_quantity,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    count(*) AS orders_count,
    {mean_amount} AS avg_check,
    max(sale_quantity) AS largest_quantity,
    count(DISTINCT product_key) AS products_count
FROM {priced_sales}
GROUP BY ALL
