-- uses: named_locations, named_pets
SELECT DISTINCT ON (customer_id)
       sale_customer_id AS customer_id, customer_first_name AS first_name,
       customer_last_name AS last_name, customer_age AS age, customer_email AS email,
       location_id, pet_id, customer_pet_name AS pet_name
FROM raw_sales
JOIN named_pets USING (customer_pet_type, customer_pet_breed)
JOIN named_locations ON country = customer_country AND city IS NULL
                    AND postal_code IS NOT DISTINCT FROM customer_postal_code
ORDER BY id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, age NULLS FIRST,
         email NULLS FIRST, location_id, pet_id, pet_name NULLS FIRST
