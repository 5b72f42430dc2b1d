-- One row per record and typed column of the view "records": its text and what that converts to.
WITH texts AS (
    SELECT record_id, column_name, text
    FROM records UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        sale_date, sale_customer_id, sale_seller_id, sale_product_id, sale_quantity,
        sale_total_price, customer_age, product_price, product_quantity, product_weight,
        product_rating, product_reviews, product_release_date, product_expiry_date
    ))
),
kinds AS (
    SELECT column_name, column_type FROM (DESCRIBE SELECT * FROM staged_sales)
),
parsed AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            THEN regexp_replace(text, '^ *([+-]?)(\d*).*$', '\10\2')
        END AS digits,
        CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN TRY_CAST(text AS DOUBLE)
        END AS number,
        CASE WHEN regexp_full_match(text, '\d\d?/\d\d?/\d{4}') AND NOT ends_with(text, '/0000')
            THEN try_strptime(text, '%m/%d/%Y')::DATE
        END AS day
    FROM texts JOIN kinds USING (column_name)
)
SELECT
    record_id,
    column_name,
    text,
    CASE column_type
        WHEN 'INTEGER' THEN TRY_CAST(digits AS INTEGER)::VARCHAR
        WHEN 'BIGINT' THEN TRY_CAST(digits AS BIGINT)::VARCHAR
        WHEN 'DOUBLE' THEN if(isfinite(number), number::VARCHAR, NULL)
        WHEN 'DATE' THEN day::VARCHAR
    END AS converted,
    column_type IN ('INTEGER', 'BIGINT') AND regexp_matches(text, '\.\d*[1-9]') AS has_fraction
FROM parsed
