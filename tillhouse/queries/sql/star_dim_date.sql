SELECT DISTINCT
    date_key,
    sale_date AS full_date,
    year(sale_date) AS year,
    quarter(sale_date) AS quarter,
    month(sale_date) AS month,
    day(sale_date) AS day
FROM {keyed_sales}
