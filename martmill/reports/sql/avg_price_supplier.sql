-- uses: supplier_facts
SELECT supplier_name, supplier_country, count(DISTINCT product_id) AS products_count,
       avg(price) AS avg_product_price
FROM supplier_facts
GROUP BY ALL
