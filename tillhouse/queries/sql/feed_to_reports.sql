WITH loaded AS MATERIALIZED {load_feed_to_staging},
staged_sales AS (FROM loaded)
SELECT 'staging' AS table_name, count(*) AS row_count,
    round(sum(amount), 2)::DOUBLE AS total_revenue
FROM {keyed_sales}
UNION ALL
SELECT * FROM {resume_stopped_run}
