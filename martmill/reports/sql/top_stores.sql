-- uses: report_store_sales
SELECT * FROM report_store_sales
ORDER BY revenue_rank, store_name NULLS FIRST, city, country
LIMIT 5
