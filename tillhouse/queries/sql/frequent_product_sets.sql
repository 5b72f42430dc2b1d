WITH RECURSIVE items AS MATERIALIZED {basket_items},
grown(products, holders) AS (
    SELECT [product_key], list(basket) FROM items GROUP BY product_key HAVING count(*) >= 3
    UNION ALL
    SELECT list_append(products, product_key), list(basket)
    FROM (SELECT products, unnest(holders) AS basket FROM grown) AS held JOIN items USING (basket)
    WHERE product_key > products[-1]
    GROUP BY products, product_key
    HAVING count(*) >= 3
),
sets AS MATERIALIZED (
    SELECT products, len(products) AS set_size, len(holders) AS baskets
    FROM grown
    WHERE len(products) > 1
)
SELECT *, NOT EXISTS (
    FROM sets AS larger
    WHERE larger.set_size > sets.set_size AND list_has_all(larger.products, sets.products)
) AS maximal
FROM sets
