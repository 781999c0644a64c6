-- uses: product_facts
SELECT category_name,
       sum(total_price) AS total_revenue,
       sum(quantity)::BIGINT AS total_quantity_sold
FROM product_facts
GROUP BY ALL
