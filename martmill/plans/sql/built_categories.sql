-- uses: dim_value_lists
SELECT value_id AS category_id, value AS category_name
FROM dim_value_lists
WHERE dimension = 'dim_category'
