WITH RECURSIVE items AS MATERIALIZED {basket_items},
links AS MATERIALIZED (
    SELECT a.product_key AS source, b.product_key AS target,
        count(*) / sum(count(*)) OVER (PARTITION BY a.product_key) AS share
    FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.product_key <> b.product_key
    GROUP BY a.product_key, b.product_key
),
nodes AS MATERIALIZED (
    SELECT source, count(*) AS neighbours, count(*) OVER () AS size FROM links GROUP BY source
),
scores(step, source, size, score) AS (
    SELECT 0, source, size, 1 / size FROM nodes
    UNION ALL
    SELECT step + 1, target, size, 0.15::DOUBLE / size + 0.85 * sum(score * share)
    FROM scores JOIN links USING (source)
    WHERE step < 20
    GROUP BY step, target, size
)
SELECT source AS product_key, neighbours, score
FROM scores JOIN nodes USING (source)
WHERE step = 20
