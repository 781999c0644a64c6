-- uses: report_customer_sales
SELECT *, row_number() OVER (ORDER BY spending_rank, customer_id) AS position
FROM report_customer_sales
