SELECT 'fact_sales' AS table_name, count(*) AS row_count,
    round(sum(amount), 2)::DOUBLE AS total_revenue
FROM {keyed_sales}
UNION ALL
SELECT 'dim_customer', count(*), NULL FROM {star_dim_customer}
UNION ALL
SELECT 'dim_seller', count(*), NULL FROM {star_dim_seller}
UNION ALL
SELECT 'dim_product', count(*), NULL FROM {star_dim_product}
UNION ALL
SELECT 'dim_store', count(*), NULL FROM {star_dim_store}
UNION ALL
SELECT 'dim_supplier', count(*), NULL FROM {star_dim_supplier}
UNION ALL
SELECT 'dim_date', count(*), NULL FROM {star_dim_date}
