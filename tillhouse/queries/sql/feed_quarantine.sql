WITH records AS (FROM feed_records)
SELECT
    record_id,
    list(column_name ORDER BY column_name) AS failed_columns,
    list(text ORDER BY column_name) AS failed_values
FROM {converted_values}
WHERE text <> '' AND converted IS NULL
GROUP BY record_id
