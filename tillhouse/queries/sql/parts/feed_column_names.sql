SELECT list(name ORDER BY place) AS expected
FROM (SELECT column_name AS name, row_number() OVER () AS place FROM (DESCRIBE feed_records))
WHERE name <> 'record_id'
