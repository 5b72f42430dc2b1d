SELECT
    CASE WHEN regexp_full_match(id, ' *[+-]?(\d+\.?\d*|\.\d+) *')
        THEN TRY_CAST(regexp_replace(id, '^ *([+-]?)(\d*).*$', '\10\2') AS BIGINT)
    END AS source_sale_id,
    customer_key, seller_key, product_key, store_key, supplier_key, date_key,
    sale_quantity, sale_total_price
FROM {keyed_sales}
