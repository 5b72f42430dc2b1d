-- Every non-empty row of every archived file, split into fields. Line 1 is the header.
WITH texts AS (
    SELECT file_id, list_filter(
        regexp_extract_all(
            regexp_replace(content, '^\x{FEFF}', ''), '((?:"[^"]*"|[^"\n])*?)(?:\r?\n|$)', 1
        ),
        lambda text: text <> ''
    ) AS texts
    FROM feed_files
),
lines AS (
    SELECT file_id, generate_subscripts(texts, 1) AS line, unnest(texts) AS text FROM texts
)
SELECT file_id, line, list_transform(
    regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
) AS fields
FROM lines
