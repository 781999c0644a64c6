-- The sales that reach a product and its category.
SELECT wh_sales.*, product_name, category_name, rating, reviews, release_date_id, expiry_date_id
FROM wh_sales
JOIN wh_product USING (product_id)
JOIN wh_category USING (category_id)
