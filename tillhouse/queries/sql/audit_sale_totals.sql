SELECT
    store_key,
    count(*) FILTER (difference = 0) AS matching,
    count(*) FILTER (difference < 0) AS below,
    count(*) FILTER (difference > 0) AS above,
    count(*) FILTER (difference IS NULL) AS unchecked,
    sum(difference)::DOUBLE AS net_difference
FROM (
    SELECT store_key,
        round(amount - product_price::VARCHAR::DECIMAL(38, 18) * sale_quantity, 2) AS difference
    FROM {keyed_sales}
)
GROUP BY store_key
