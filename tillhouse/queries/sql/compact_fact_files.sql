WITH loads AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(loaded_at)))::DATE AS load_week
    FROM staged_sales
)
SELECT *, NULL::DATE AS load_week FROM wh_sales
UNION ALL BY NAME
SELECT * FROM {star_fact_sales} AS sales POSITIONAL JOIN loads
