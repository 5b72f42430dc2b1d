SELECT customer_country, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM wh_customers SEMI JOIN wh_sales USING (customer_key)
GROUP BY customer_country
