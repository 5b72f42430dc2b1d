SELECT
    customer_key, customer_first_name, customer_last_name, customer_email, customer_country,
    round(sum(amount), 2)::DOUBLE AS total_purchases,
    count(*) AS orders_count,
    {mean_amount} AS avg_check,
    rank() OVER (ORDER BY total_purchases DESC NULLS LAST) AS customer_revenue_rank,
    count(*) OVER (PARTITION BY customer_country) AS customers_in_country
FROM {priced_sales} AS sales JOIN wh_customers USING (customer_key)
GROUP BY customer_key, customer_first_name, customer_last_name, customer_email, customer_country
