SELECT
    seller_key, seller_first_name, seller_last_name, seller_country,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    count(*) AS orders_count,
    {mean_amount} AS avg_check,
    count(DISTINCT customer_key) AS customers,
    rank() OVER (PARTITION BY seller_country ORDER BY total_revenue DESC NULLS LAST) AS country_rank
FROM {priced_sales} AS sales JOIN wh_sellers USING (seller_key)
GROUP BY seller_key, seller_first_name, seller_last_name, seller_country
