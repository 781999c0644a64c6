-- What the sketches estimate.
-- uses: store_facts
SELECT country, year, month, count(*) AS orders_count, count(DISTINCT customer_id) AS buyers
FROM store_facts
JOIN wh_date USING (date_id)
GROUP BY country, year, ROLLUP (month)
