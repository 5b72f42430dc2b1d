-- The stored and the staged sales together; the date is null where it is not known.
SELECT product_key, full_date AS sale_date, sale_quantity, amount, false AS is_staged
FROM {priced_sales} AS sales LEFT JOIN wh_dates USING (date_key)
UNION ALL
SELECT product_key, sale_date, sale_quantity, amount, true FROM {keyed_sales}
