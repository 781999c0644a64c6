-- uses: supplier_facts
SELECT supplier_name, supplier_country, count(*) AS orders_count, sum(total_price) AS total_revenue,
       avg(price) AS avg_product_price,
       rank() OVER (ORDER BY round(sum(total_price), 2) DESC NULLS LAST)::INTEGER AS revenue_rank
FROM supplier_facts
GROUP BY supplier_name, supplier_country
