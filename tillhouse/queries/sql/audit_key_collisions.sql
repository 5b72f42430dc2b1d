SELECT entity, entity_key, count(DISTINCT parts) AS natural_keys, count(*) AS sales
FROM {natural_keys}
GROUP BY ALL
HAVING natural_keys > 1
