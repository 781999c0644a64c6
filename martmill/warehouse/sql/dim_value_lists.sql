SELECT DISTINCT dimension,
       dense_rank() OVER (PARTITION BY dimension ORDER BY value) AS value_id,
       value
FROM (
    SELECT unnest(['dim_pet_type', 'dim_pet_breed', 'dim_category', 'dim_pet_category',
                   'dim_brand']) AS dimension,
           unnest([customer_pet_type, customer_pet_breed, product_category, pet_category,
                   product_brand]) AS value
    FROM raw_sales
)
WHERE value <> ''
