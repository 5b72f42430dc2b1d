WITH sales AS (
    SELECT amount, make_timestamp(epoch_us(loaded_at))::DATE AS load_date,
        load_date - sale_date AS delay
    FROM {keyed_sales}
)
SELECT
    load_date,
    CASE
        WHEN delay IS NULL THEN 'undated'
        WHEN delay < 0 THEN 'future'
        WHEN delay > 7 THEN 'late'
        ELSE 'on_time'
    END AS status,
    count(*) AS orders_count,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    max(delay) AS max_delay_days
FROM sales
GROUP BY ALL
