-- uses: product_facts
WITH sales AS (
    SELECT category_name, full_date, ifnull(total_price, 0) AS amount,
           unnest(['month', 'weekday']) AS cycle, unnest([month, day_of_week]) AS slot
    FROM product_facts
    JOIN wh_date USING (date_id)
)
SELECT category_name, cycle, slot, revenue / slot_days AS daily_revenue,
       CASE WHEN round(whole, 2) <> 0
            THEN revenue / slot_days / (whole / (SELECT count(DISTINCT full_date) FROM sales))
       END AS seasonal_index
FROM (SELECT category_name, cycle, slot, sum(amount) AS revenue FROM sales GROUP BY ALL)
JOIN (SELECT cycle, slot, count(DISTINCT full_date) AS slot_days FROM sales GROUP BY ALL)
    USING (cycle, slot)
JOIN (SELECT category_name, cycle, sum(amount) AS whole FROM sales GROUP BY ALL)
    USING (category_name, cycle)
