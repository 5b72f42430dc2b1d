-- DuckDB lower-cases letter by letter, so this holds for text without a dotted I or final sigma.
SELECT entity, entity_key AS old_key, sha256(array_to_string(list_transform(
    list_transform(parts, lambda part: lower(nfc_normalize(trim(coalesce(part, ''), ' ')))),
    lambda text: strlen(text) || ':' || text
), '')) AS new_key, count(*) AS sales
FROM {natural_keys}
GROUP BY ALL
