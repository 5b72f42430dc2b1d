WITH latest AS {latest_customers}
SELECT *, 'inserted' AS change FROM latest ANTI JOIN wh_customers USING (customer_key)
UNION ALL
SELECT *, 'updated'
FROM (FROM latest EXCEPT FROM wh_customers) AS changed SEMI JOIN wh_customers USING (customer_key)
UNION ALL
SELECT *, 'unchanged' FROM (FROM latest INTERSECT FROM wh_customers)
UNION ALL
SELECT *, 'unchanged' FROM wh_customers ANTI JOIN latest USING (customer_key)
