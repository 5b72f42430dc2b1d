WITH RECURSIVE customers AS MATERIALIZED (
    SELECT
        customer_key,
        lower(trim(customer_email, ' ')) AS email,
        nullif(lower(trim(customer_first_name, ' ')), '') AS first_name,
        nullif(lower(trim(customer_last_name, ' ')), '') AS last_name,
        nullif(lower(trim(customer_postal_code, ' ')), '') AS postal_code
    FROM wh_customers
),
links AS MATERIALIZED (
    SELECT a.customer_key AS source, b.customer_key AS target
    FROM customers AS a JOIN customers AS b USING (email)
    WHERE contains(email, '@')
    UNION
    SELECT a.customer_key, b.customer_key
    FROM customers AS a JOIN customers AS b USING (first_name, last_name, postal_code)
),
reach(customer_key, source) AS (
    SELECT customer_key, customer_key FROM customers
    UNION
    SELECT customer_key, target FROM reach JOIN links USING (source)
)
SELECT customer_key, min(source) AS person_key, count(*) AS person_keys
FROM reach
GROUP BY customer_key
