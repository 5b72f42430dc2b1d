WITH attributes AS (
    SELECT column_name, replace(split_part(column_name, '_', 1), 'pet', 'product') AS entity
    FROM (DESCRIBE SELECT * EXCLUDE (id, loaded_at) FROM staged_sales)
    WHERE NOT starts_with(column_name, 'sale_')
),
per_key AS (
    SELECT
        column_name,
        keys[list_position(['customer', 'seller', 'product', 'store', 'supplier'], entity)] AS key,
        count(DISTINCT text) > 1 AS conflicts,
        count(text) BETWEEN 1 AND count(*) - 1 AS partly_null
    FROM {staged_cells} AS cells JOIN attributes USING (column_name)
    GROUP BY column_name, key
)
SELECT
    entity,
    column_name AS attribute,
    count(key) AS entity_keys,
    count(*) FILTER (conflicts) AS conflicting_keys,
    count(*) FILTER (partly_null) AS partly_null_keys
FROM attributes LEFT JOIN per_key USING (column_name)
GROUP BY ALL
