-- uses: dated_facts
SELECT year, month, count(*) AS orders_count, sum(total_price) AS total_revenue,
       avg(total_price) AS avg_order_size,
       sum(sum(total_price)) OVER (PARTITION BY year ORDER BY month) AS cumulative_revenue
FROM dated_facts
GROUP BY year, month
