-- uses: report_time_sales
SELECT * FROM report_time_sales WHERE year = 2023 ORDER BY month
