WITH headers AS (
    SELECT file_id, names FROM {feed_headers} AS headers JOIN feed_files USING (file_id)
    WHERE ends_with(file_name, '.csv')
),
added AS (
    SELECT coalesce(list(DISTINCT name ORDER BY name), []) AS added_columns
    FROM (SELECT unnest(names) AS name FROM headers), {feed_column_names}
    WHERE name <> '' AND NOT list_contains(expected, name)
),
split AS MATERIALIZED (
    SELECT row_number() OVER () AS record_id, file_id, line - 1 AS record_number, names, fields
    FROM {feed_rows} AS lines JOIN headers USING (file_id)
    WHERE line > 1
),
records AS (
    SELECT
        record_id,
        fields[list_position(names, 'sale_date')] AS sale_date,
        fields[list_position(names, 'sale_total_price')] AS sale_total_price
    FROM split
    UNION ALL BY NAME
    FROM feed_records WHERE false
)
SELECT
    file_id, record_number,
    nullif(fields[list_position(names, 'id')], '') AS id,
    typed['sale_date']::DATE AS sale_date,
    typed['sale_total_price']::DOUBLE AS sale_total_price,
    added_columns,
    list_transform(added_columns, lambda name: nullif(fields[list_position(names, name)], ''))
        AS added_values
FROM split JOIN {typed_values} AS converted USING (record_id), added
