-- uses: dated_facts
SELECT sale_id, customer_id, full_date, count(*) OVER so_far AS orders_to_date,
       sum(total_price) OVER so_far AS spent_to_date
FROM dated_facts
WINDOW so_far AS (PARTITION BY customer_id, year ORDER BY full_date)
