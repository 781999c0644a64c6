-- uses: dim_value_lists, dim_date
WITH date_ids AS (SELECT text, date_id FROM valid_dates JOIN dim_date ON full_date = day)
SELECT DISTINCT ON (product_id)
       sale_product_id AS product_id, product_name, category.value_id AS category_id,
       animal.value_id AS pet_category_id, brand.value_id AS brand_id,
       product_price::DOUBLE AS price, product_quantity AS quantity,
       product_weight::DOUBLE AS weight, product_color AS color, product_size AS size,
       product_material AS material, product_description AS description,
       product_rating::DOUBLE AS rating, product_reviews AS reviews,
       released.date_id AS release_date_id, expires.date_id AS expiry_date_id
FROM raw_sales
JOIN dim_value_lists category
  ON category.dimension = 'dim_category' AND category.value = product_category
JOIN dim_value_lists animal ON animal.dimension = 'dim_pet_category' AND animal.value = pet_category
JOIN dim_value_lists brand ON brand.dimension = 'dim_brand' AND brand.value = product_brand
JOIN date_ids released ON released.text = product_release_date
JOIN date_ids expires ON expires.text = product_expiry_date
ORDER BY id NULLS FIRST, product_name NULLS FIRST, category_id, pet_category_id, brand_id,
         price NULLS FIRST, quantity NULLS FIRST, weight NULLS FIRST, color NULLS FIRST,
         size NULLS FIRST, material NULLS FIRST, description NULLS FIRST, rating NULLS FIRST,
         reviews NULLS FIRST, release_date_id, expiry_date_id
