WITH dated AS {dated_sales}, cutoff AS (SELECT max(sale_date) - 730 AS day FROM dated)
SELECT * REPLACE (
    if(
        (FROM cutoff) IS NULL
            OR customer_key IN (SELECT customer_key FROM dated WHERE sale_date > (FROM cutoff)),
        customer_key, sha256('')
    ) AS customer_key
)
FROM wh_sales
