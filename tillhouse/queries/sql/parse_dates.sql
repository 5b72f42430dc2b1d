WITH records AS (FROM feed_records)
SELECT
    record_id,
    typed['sale_date']::DATE AS sale_date,
    typed['product_release_date']::DATE AS product_release_date,
    typed['product_expiry_date']::DATE AS product_expiry_date
FROM {typed_values}
