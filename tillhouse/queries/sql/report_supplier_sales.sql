WITH prices AS (
    SELECT supplier_key, {mean_amount} AS avg_product_price
    FROM (SELECT supplier_key, list_price AS amount FROM {supplied_sales})
    GROUP BY supplier_key
)
SELECT
    supplier_key, supplier_name, supplier_city, supplier_country,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    count(DISTINCT product_key) AS products_count,
    max(avg_product_price) AS avg_product_price,
    rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS supplier_revenue_rank,
    (sum(round(sum(amount), 2)) OVER (PARTITION BY supplier_country))::DOUBLE
        AS supplier_country_revenue
FROM {supplied_sales} AS sales JOIN prices USING (supplier_key)
GROUP BY supplier_key, supplier_name, supplier_city, supplier_country
