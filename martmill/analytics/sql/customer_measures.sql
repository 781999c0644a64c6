-- What the clusters are learned from.
SELECT customer_id,
       count(*) AS orders_count,
       coalesce(avg(total_price) FILTER (total_price > 0), 0) AS avg_check,
       coalesce(avg(quantity) FILTER (quantity > 0), 0) AS avg_quantity
FROM wh_sales
GROUP BY customer_id
