SELECT
    strftime(sale_date, '%Y%m')::INTEGER AS sale_month,
    count(*) AS row_count,
    round(sum(amount), 2)::DOUBLE AS total_revenue,
    bool_or(is_staged) AS touched
FROM {all_sales}
GROUP BY sale_month
