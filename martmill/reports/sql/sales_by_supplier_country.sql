-- uses: supplier_facts
SELECT supplier_country, count(*) AS orders_count, sum(total_price) AS total_revenue,
       sum(total_price) / (
           SELECT sum(total_price) FROM supplier_facts HAVING round(sum(total_price), 2) <> 0
       ) AS revenue_share
FROM supplier_facts
GROUP BY supplier_country
