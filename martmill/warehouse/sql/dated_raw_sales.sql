-- uses: valid_dates
SELECT raw_sales.*, day AS sale_day
FROM raw_sales
LEFT JOIN valid_dates ON text = sale_date
