WITH earlier AS (
    SELECT product_key, sum(sale_quantity)::BIGINT AS quantity_before,
        rank() OVER (ORDER BY quantity_before DESC NULLS LAST) AS rank_before
    FROM wh_sales
    GROUP BY product_key
),
later AS (
    SELECT product_key, sum(sale_quantity)::BIGINT AS quantity_after,
        rank() OVER (ORDER BY quantity_after DESC NULLS LAST) AS rank_after
    FROM {all_sales}
    GROUP BY product_key
)
SELECT
    product_key, quantity_before, quantity_after, rank_before, rank_after,
    rank_before - rank_after AS places_gained
FROM later LEFT JOIN earlier USING (product_key)
