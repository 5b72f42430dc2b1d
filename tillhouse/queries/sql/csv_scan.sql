SELECT * EXCLUDE (file_id)
FROM {feed_load_by_header}
WHERE file_id IN (SELECT file_id FROM {feed_file_check} WHERE status = 'ok')
