-- uses: fact_sales
SELECT customer_pet_type AS pet_type, value AS pet_category, count(*) AS orders_count,
       count(DISTINCT customer_id) AS customers_count,
       sum(fact_sales.quantity)::BIGINT AS total_quantity, sum(total_price) AS total_revenue
FROM fact_sales
JOIN dim_customer USING (customer_id)
JOIN named_pets USING (pet_id)
JOIN dim_product USING (product_id)
JOIN dim_value_lists ON dimension = 'dim_pet_category' AND value_id = pet_category_id
GROUP BY ALL
