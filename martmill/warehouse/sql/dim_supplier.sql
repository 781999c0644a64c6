-- uses: named_locations
SELECT DISTINCT ON (name, email)
       dense_rank() OVER (
           ORDER BY supplier_name NULLS FIRST, supplier_email NULLS FIRST
       ) AS supplier_id,
       supplier_name AS name, supplier_contact AS contact, supplier_email AS email,
       supplier_phone AS phone, location_id
FROM raw_sales
JOIN named_locations ON country = supplier_country AND city = supplier_city AND state IS NULL
                    AND address IS NOT DISTINCT FROM supplier_address
ORDER BY id NULLS FIRST, contact NULLS FIRST, phone NULLS FIRST, location_id
