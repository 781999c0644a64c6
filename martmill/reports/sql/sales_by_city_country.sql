-- uses: store_facts
SELECT CASE WHEN country IS NULL THEN 'total' WHEN city IS NULL THEN 'country' ELSE 'city' END
           AS level,
       country, city, count(*) AS orders_count, sum(total_price) AS total_revenue,
       sum(total_price) / (
           SELECT sum(total_price) FROM store_facts HAVING round(sum(total_price), 2) <> 0
       ) AS revenue_share
FROM store_facts
GROUP BY ROLLUP (country, city)
HAVING count(*) > 0
