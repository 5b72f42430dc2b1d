SELECT
    store_key, store_name, store_city, store_country,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    count(*) AS orders_count,
    {mean_amount} AS avg_check,
    rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS store_revenue_rank,
    (sum(round(sum(amount), 2)) OVER (PARTITION BY store_city, store_country))::DOUBLE
        AS city_country_revenue
FROM {priced_sales} AS sales JOIN wh_stores USING (store_key)
GROUP BY store_key, store_name, store_city, store_country
