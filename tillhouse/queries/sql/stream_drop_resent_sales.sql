SELECT DISTINCT * EXCLUDE (loaded_at) FROM staged_sales
