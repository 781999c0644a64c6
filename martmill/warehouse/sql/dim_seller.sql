-- uses: named_locations
SELECT DISTINCT ON (seller_id)
       sale_seller_id AS seller_id, seller_first_name AS first_name,
       seller_last_name AS last_name, seller_email AS email, location_id
FROM raw_sales
JOIN named_locations ON country = seller_country AND city IS NULL
                    AND postal_code IS NOT DISTINCT FROM seller_postal_code
ORDER BY id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, email NULLS FIRST,
         location_id
