-- uses: dated_facts
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY start) AS cohort_size
    FROM (SELECT customer_id, min(make_date(year, month, 1)) AS start FROM dated_facts GROUP BY ALL)
)
SELECT year(start)::INTEGER AS cohort_year, month(start)::INTEGER AS cohort_month,
       date_diff('month', start, make_date(year, month, 1))::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM dated_facts
JOIN cohorts USING (customer_id)
GROUP BY cohort_year, cohort_month, months_since, cohort_size
