-- uses: dated_facts
WITH customers AS (
    SELECT customer_id,
           ((SELECT max(full_date) FROM dated_facts) - max(full_date))::INTEGER AS recency_days,
           count(*) AS orders_count,
           ifnull(sum(round(total_price * 100)), 0) / 100 AS total_spent
    FROM dated_facts
    GROUP BY customer_id
), worse AS (
    SELECT *, count(*) OVER () AS everyone,
           rank() OVER (ORDER BY recency_days DESC) - 1 AS less_recent,
           rank() OVER (ORDER BY orders_count) - 1 AS less_often,
           rank() OVER (ORDER BY total_spent) - 1 AS less_spent
    FROM customers
)
SELECT customer_id, recency_days, orders_count, total_spent,
       (1 + 5 * less_recent // everyone)::INTEGER AS r_score,
       (1 + 5 * less_often // everyone)::INTEGER AS f_score,
       (1 + 5 * less_spent // everyone)::INTEGER AS m_score,
       concat(r_score, f_score, m_score) AS segment
FROM worse
