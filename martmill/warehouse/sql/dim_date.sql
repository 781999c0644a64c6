-- uses: valid_dates
SELECT DISTINCT dense_rank() OVER (ORDER BY day) AS date_id,
       day AS full_date,
       year(day)::INTEGER AS year,
       month(day)::INTEGER AS month,
       (dayofweek(day) + 1)::INTEGER AS day_of_week
FROM valid_dates
