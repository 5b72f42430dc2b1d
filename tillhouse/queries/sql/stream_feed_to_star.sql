WITH loaded AS MATERIALIZED {load_feed_to_staging},
staged_sales AS (FROM loaded)
SELECT * FROM {star_fact_sales}
