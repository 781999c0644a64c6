-- uses: places
SELECT *, rank() OVER (ORDER BY round(total_spent, 2) DESC NULLS LAST)::INTEGER AS spending_rank
FROM (
    SELECT customer_id, first_name, last_name, email, country, count(*) AS orders_count,
           sum(total_price) AS total_spent, avg(total_price) AS avg_check
    FROM wh_sales
    JOIN wh_customer USING (customer_id)
    JOIN places USING (location_id)
    GROUP BY ALL
)
