WITH records AS (FROM feed_records)
SELECT
    record_id,
    typed['sale_customer_id']::BIGINT AS sale_customer_id,
    typed['sale_seller_id']::BIGINT AS sale_seller_id,
    typed['sale_product_id']::BIGINT AS sale_product_id,
    typed['sale_quantity']::INTEGER AS sale_quantity,
    typed['sale_total_price']::DOUBLE AS sale_total_price,
    typed['customer_age']::INTEGER AS customer_age,
    typed['product_price']::DOUBLE AS product_price,
    typed['product_quantity']::INTEGER AS product_quantity,
    typed['product_weight']::DOUBLE AS product_weight,
    typed['product_rating']::DOUBLE AS product_rating,
    typed['product_reviews']::INTEGER AS product_reviews
FROM {typed_values}
