WITH shapes AS (
    SELECT file_id, count(*) AS records, count(*) FILTER (len(fields) <> len(names)) AS ragged
    FROM {feed_rows} AS lines
    JOIN {feed_headers} AS headers USING (file_id)
    JOIN feed_files USING (file_id)
    WHERE line > 1 AND ends_with(file_name, '.csv')
    GROUP BY file_id
)
SELECT
    file_id,
    CASE
        WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
        WHEN names IS NULL THEN 'empty'
        WHEN names = {feed_column_names} THEN 'ok'
        WHEN list_sort(names) = list_sort({feed_column_names}) THEN 'reordered'
        ELSE 'different'
    END AS status,
    coalesce(records, 0) AS records,
    coalesce(ragged, 0) AS ragged_records,
    nullif(min(file_id) OVER (PARTITION BY content), file_id) AS copy_of
FROM feed_files
LEFT JOIN {feed_headers} AS headers USING (file_id)
LEFT JOIN shapes USING (file_id)
