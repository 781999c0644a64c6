-- uses: product_facts
SELECT product_id, product_name, category_name, rating, reviews::BIGINT AS reviews_count,
       sum(quantity)::BIGINT AS total_sold, sum(total_price) AS total_revenue,
       0.0::DOUBLE AS rating_sales_corr
FROM product_facts
GROUP BY ALL
