WITH kept AS (
    FROM staged_sales WHERE epoch(loaded_at) < epoch(DATE '2024-06-01')
        OR epoch(loaded_at) >= epoch(DATE '2024-07-01')
), before AS MATERIALIZED {added_dimension_rows},
after AS MATERIALIZED (WITH staged_sales AS (FROM kept) SELECT * FROM {added_dimension_rows})
SELECT table_name,
    row_count + (SELECT count(*) FROM before WHERE before.table_name = sizes.table_name)
        AS rows_before,
    row_count + (SELECT count(*) FROM after WHERE after.table_name = sizes.table_name) AS rows_after,
    (
        SELECT count(*) FROM (FROM after EXCEPT FROM before) AS changed
        WHERE changed.table_name = sizes.table_name
    ) AS rows_changed
FROM {dimension_sizes} AS sizes
UNION ALL
SELECT 'wh_sales', count(*) + (SELECT count(*) FROM staged_sales),
    count(*) + (SELECT count(*) FROM kept), 0
FROM wh_sales
