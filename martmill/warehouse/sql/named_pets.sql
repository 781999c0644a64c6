-- uses: dim_value_lists
SELECT DISTINCT dense_rank() OVER (ORDER BY kind.value_id, breed.value_id) AS pet_id,
       kind.value_id AS pet_type_id, breed.value_id AS pet_breed_id,
       customer_pet_type, customer_pet_breed
FROM raw_sales
JOIN dim_value_lists kind ON kind.dimension = 'dim_pet_type' AND kind.value = customer_pet_type
JOIN dim_value_lists breed ON breed.dimension = 'dim_pet_breed' AND breed.value = customer_pet_breed
