WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS support FROM {basket_items}
)
SELECT
    a.product_key AS product_a,
    b.product_key AS product_b,
    count(*) AS baskets,
    count(*) / a.support AS confidence_ab,
    count(*) / b.support AS confidence_ba,
    count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.support * b.support) AS lift
FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.support, b.support
HAVING count(*) >= 3
