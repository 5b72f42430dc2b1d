-- One row per staged sale and feed column, with the value as text and the sale's keys.
SELECT [customer_key, seller_key, product_key, store_key, supplier_key] AS keys, column_name, text
FROM (SELECT COLUMNS(* EXCLUDE (loaded_at, date_key, amount))::VARCHAR FROM {keyed_sales})
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(lambda name: name NOT LIKE '%_key')))
