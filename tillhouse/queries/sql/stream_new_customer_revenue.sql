SELECT
    sale_date,
    store_country,
    count(*) FILTER (is_known) AS known_orders,
    count(*) FILTER (NOT is_known) AS new_orders,
    round(sum(amount) FILTER (is_known), 2)::DOUBLE AS known_revenue,
    round(sum(amount) FILTER (NOT is_known), 2)::DOUBLE AS new_revenue
FROM (
    SELECT *, customer_key IN (SELECT customer_key FROM wh_customers) AS is_known
    FROM {keyed_sales}
)
GROUP BY ALL
