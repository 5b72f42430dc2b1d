SELECT file_id, list_transform(fields, lambda name: lower(trim(name, ' ' || chr(9)))) AS names
FROM {feed_rows}
WHERE line = 1
