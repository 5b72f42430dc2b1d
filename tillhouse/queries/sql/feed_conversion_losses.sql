WITH records AS (FROM feed_records)
SELECT
    column_name,
    count(record_id) FILTER (coalesce(text, '') = '') AS missing,
    count(converted) AS converted,
    count(*) FILTER (text <> '' AND converted IS NULL) AS failed,
    count(converted) FILTER (has_fraction) AS truncated
FROM (DESCRIBE SELECT * EXCLUDE (loaded_at) FROM staged_sales) AS columns
LEFT JOIN {converted_values} AS cells USING (column_name)
WHERE column_type <> 'VARCHAR'
GROUP BY column_name
