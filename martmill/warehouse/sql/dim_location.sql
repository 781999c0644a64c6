-- uses: dim_country, dim_city
WITH roles AS (
    SELECT unnest(['person', 'person', 'store', 'supplier']) AS kind,
           unnest([customer_country, seller_country, store_country, supplier_country]) AS country,
           unnest([NULL, NULL, store_city, supplier_city]) AS city,
           unnest([customer_postal_code, seller_postal_code, NULL, NULL]) AS postal_code,
           unnest([NULL, NULL, store_location, supplier_address]) AS address,
           store_state
    FROM raw_sales
)
SELECT DISTINCT dense_rank() OVER (
           ORDER BY country_id, city_id NULLS FIRST, postal_code NULLS FIRST, address NULLS FIRST
       ) AS location_id,
       country_id, city_id, postal_code, address
FROM roles
JOIN dim_country USING (country)
LEFT JOIN dim_city USING (city)
WHERE kind = 'person'
   OR city_id IS NOT NULL AND (kind = 'supplier' OR state IS NOT DISTINCT FROM store_state)
