-- uses: fact_sales
SELECT seller_id, first_name, last_name, country, count(*) AS orders_count,
       sum(total_price) AS total_revenue, avg(total_price) AS avg_check,
       rank() OVER (
           PARTITION BY country ORDER BY round(sum(total_price), 2) DESC NULLS LAST
       )::INTEGER AS country_rank
FROM fact_sales
JOIN dim_seller USING (seller_id)
JOIN named_locations USING (location_id)
GROUP BY seller_id, first_name, last_name, country
