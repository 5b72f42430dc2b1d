WITH counts AS (SELECT column_name, text, count(*) AS n FROM {staged_cells} GROUP BY ALL)
SELECT
    column_name,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count,
    count(text) AS distinct_count,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count,
    if(column_type = 'VARCHAR', max(length(text)), NULL) AS max_length,
    if(column_type = 'VARCHAR', coalesce(sum(n) FILTER (text <> trim(text, ' ')), 0), NULL)::BIGINT
        AS padded_count
FROM (DESCRIBE SELECT * EXCLUDE (loaded_at) FROM staged_sales) AS columns
LEFT JOIN counts USING (column_name)
GROUP BY column_name, column_type
