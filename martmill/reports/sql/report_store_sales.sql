-- uses: store_facts
SELECT store_name, city, country, count(*) AS orders_count, sum(total_price) AS total_revenue,
       avg(total_price) AS avg_check,
       rank() OVER (ORDER BY round(sum(total_price), 2) DESC NULLS LAST)::INTEGER AS revenue_rank
FROM store_facts
GROUP BY store_name, city, country
