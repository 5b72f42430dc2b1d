WITH yearly AS (
    SELECT product_key, year(sale_date)::INTEGER AS year, sum(amount) AS revenue,
        coalesce(sum(sale_quantity), 0) AS units
    FROM {dated_sales} WHERE amount IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT coalesce(now.product_key, old.product_key) AS product_key,
        coalesce(now.year, old.year + 1) AS year, old.revenue AS old_revenue, now.revenue,
        -- In units of 1e-12, so that the division is one of whole numbers.
        (old.revenue::DECIMAL(25, 12) * 1000000000000)::HUGEINT * (now.units - old.units) AS scaled,
        nullif(old.units, 0) * 10000000000 AS per_cent
    FROM yearly AS now FULL JOIN yearly AS old
        ON now.product_key = old.product_key AND now.year = old.year + 1
), parts AS (
    SELECT year, product_category,
        coalesce(round(sum(old_revenue), 2), 0) AS previous,
        coalesce(round(sum(revenue), 2), 0) AS total,
        coalesce(round(sum(revenue) FILTER (old_revenue IS NULL), 2), 0) AS gained,
        coalesce(round(sum(old_revenue) FILTER (revenue IS NULL), 2), 0) AS lost,
        coalesce(sum(sign(scaled) * ((2 * abs(scaled) + per_cent) // (2 * per_cent)))
            FILTER (per_cent > 0), 0)::DECIMAL(30, 0) * 0.01 AS volume
    FROM compared LEFT JOIN wh_products USING (product_key)
    WHERE year IN (SELECT year FROM yearly) AND year - 1 IN (SELECT year FROM yearly)
    GROUP BY ALL
)
SELECT year, product_category, previous::DOUBLE AS previous_revenue, total::DOUBLE AS total_revenue,
    gained::DOUBLE AS gained_revenue, lost::DOUBLE AS lost_revenue, volume::DOUBLE AS volume_effect,
    (total - previous - gained - volume + lost)::DOUBLE AS price_effect
FROM parts
