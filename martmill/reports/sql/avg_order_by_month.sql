-- uses: dated_facts
SELECT year, month, count(*) AS orders_count, avg(total_price) AS avg_order_size,
       avg(quantity) AS avg_quantity
FROM dated_facts
GROUP BY ALL
