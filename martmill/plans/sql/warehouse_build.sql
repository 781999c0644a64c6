-- uses: fact_sales, dim_pet
SELECT 'fact_sales' AS table_name, count(*) AS row_count FROM fact_sales
UNION ALL SELECT 'dim_country', count(*) FROM dim_country
UNION ALL SELECT 'dim_city', count(*) FROM dim_city
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_pet', count(*) FROM dim_pet
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_supplier', count(*) FROM dim_supplier
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL
SELECT dimension, count(value)
FROM (SELECT unnest(['dim_pet_type', 'dim_pet_breed', 'dim_category', 'dim_pet_category',
                     'dim_brand']) AS dimension)
LEFT JOIN dim_value_lists USING (dimension)
GROUP BY dimension
