WITH days AS (SELECT store_key, sale_date, sum(amount) AS amount FROM {dated_sales} GROUP BY ALL)
SELECT
    this.store_key,
    this.sale_date,
    round(max(this.amount), 2)::DOUBLE AS day_revenue,
    round(sum(other.amount) FILTER (this.sale_date - other.sale_date < 7), 2)::DOUBLE AS revenue_7d,
    round(sum(other.amount) FILTER (this.sale_date - other.sale_date < 28), 2)::DOUBLE
        AS revenue_28d,
    round(sum(other.amount) FILTER (year(this.sale_date) = year(other.sale_date)), 2)::DOUBLE
        AS revenue_ytd
FROM days AS this
JOIN days AS other ON other.store_key = this.store_key AND other.sale_date <= this.sale_date
GROUP BY this.store_key, this.sale_date
