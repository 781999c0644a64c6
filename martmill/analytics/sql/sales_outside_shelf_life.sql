-- uses: product_facts
SELECT category_name, sold.year, count(*) AS orders_count,
       count(*) FILTER (sold.full_date < released.full_date) AS before_release,
       count(*) FILTER (sold.full_date > expires.full_date) AS after_expiry,
       count(*) FILTER (released.full_date IS NULL OR expires.full_date IS NULL) AS unknown_dates,
       ifnull(sum(total_price) FILTER (sold.full_date > expires.full_date), 0) AS expired_revenue
FROM product_facts
JOIN wh_date sold USING (date_id)
LEFT JOIN wh_date released ON released.date_id = release_date_id
LEFT JOIN wh_date expires ON expires.date_id = expiry_date_id
GROUP BY ALL
