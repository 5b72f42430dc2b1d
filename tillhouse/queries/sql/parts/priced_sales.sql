-- The stored sales, with the amount paid as the decimal that it prints as.
SELECT *, sale_total_price::VARCHAR::DECIMAL(38, 18) AS amount
FROM wh_sales
