SELECT sales.*, full_date AS sale_date
FROM {priced_sales} AS sales
JOIN wh_dates USING (date_key)
WHERE full_date IS NOT NULL
