-- uses: dated_facts
SELECT CASE WHEN year IS NULL THEN 'total' WHEN month IS NULL THEN 'year' ELSE 'month' END AS level,
       year, month, count(*) AS orders_count, sum(total_price) AS total_revenue,
       avg(total_price) AS avg_order_size
FROM dated_facts
GROUP BY ROLLUP (year, month)
HAVING count(*) > 0
