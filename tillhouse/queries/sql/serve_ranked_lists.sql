WITH quality AS {report_product_quality},
ranked (ranked_by, entity_key, mart_rank, total_revenue) AS (
    SELECT 'product_sales_rank', product_key, product_sales_rank, total_revenue
    FROM {report_product_sales}
    UNION ALL
    SELECT 'customer_revenue_rank', customer_key, customer_revenue_rank, total_purchases
    FROM {report_customer_sales}
    UNION ALL
    SELECT 'store_revenue_rank', store_key, store_revenue_rank, total_revenue
    FROM {report_store_sales}
    UNION ALL
    SELECT 'supplier_revenue_rank', supplier_key, supplier_revenue_rank, total_revenue
    FROM {report_supplier_sales}
    UNION ALL
    SELECT 'highest_rating_rank', product_key, highest_rating_rank, total_revenue FROM quality
    UNION ALL
    SELECT 'lowest_rating_rank', product_key, lowest_rating_rank, total_revenue FROM quality
    UNION ALL
    SELECT 'reviews_rank', product_key, reviews_rank, total_revenue FROM quality
)
SELECT * FROM ranked WHERE mart_rank BETWEEN 1 AND 100
