-- uses: dated_facts, dated_raw_sales
SELECT year, month, count(*) AS orders_count, sum(amount) AS total_revenue,
       avg(amount) AS avg_order_size,
       sum(sum(amount)) OVER (PARTITION BY year ORDER BY month) AS cumulative_revenue,
       count(*) FILTER (is_added) AS added_orders
FROM (
    SELECT year, month, total_price AS amount, false AS is_added FROM dated_facts
    UNION ALL
    SELECT year(sale_day)::INTEGER, month(sale_day)::INTEGER, sale_total_price::DOUBLE, true
    FROM dated_raw_sales
    WHERE sale_day IS NOT NULL
)
GROUP BY year, month
