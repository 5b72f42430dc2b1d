SELECT
    country,
    city,
    sha256(to_json([country, city])::VARCHAR) AS location_key,
    count(*) FILTER (is_store) AS stores,
    count(*) FILTER (NOT is_store) AS suppliers
FROM (
    SELECT store_country AS country, store_city AS city, true AS is_store FROM wh_stores
    UNION ALL
    SELECT supplier_country, supplier_city, false FROM wh_suppliers
)
GROUP BY country, city
