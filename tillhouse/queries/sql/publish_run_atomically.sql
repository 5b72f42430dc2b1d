SELECT unnest(['stopped', 'pinned']) AS reader, * FROM {run_figures}
UNION ALL
SELECT 'fresh', * FROM (
    WITH wh_sales AS MATERIALIZED {star_fact_sales}, wh_customers AS {star_dim_customer},
    wh_sellers AS {star_dim_seller}, wh_products AS {star_dim_product},
    wh_stores AS {star_dim_store}, wh_suppliers AS {star_dim_supplier}, wh_dates AS {star_dim_date}
    SELECT * FROM {run_figures}
)
