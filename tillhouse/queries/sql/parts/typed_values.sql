-- Each record of the view "records" with a map from its typed columns to their converted values.
SELECT record_id, map(list(column_name), list(converted)) AS typed
FROM {converted_values}
GROUP BY record_id
