-- uses: named_locations
SELECT DISTINCT ON (store_name, email)
       dense_rank() OVER (ORDER BY store_name NULLS FIRST, store_email NULLS FIRST) AS store_id,
       store_name, location_id, store_phone AS phone, store_email AS email
FROM raw_sales
JOIN named_locations ON country = store_country AND city = store_city
                    AND state IS NOT DISTINCT FROM store_state
                    AND address IS NOT DISTINCT FROM store_location
ORDER BY id NULLS FIRST, location_id, phone NULLS FIRST
