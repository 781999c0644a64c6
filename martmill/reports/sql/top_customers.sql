-- uses: report_customer_sales
SELECT * FROM report_customer_sales ORDER BY spending_rank, customer_id LIMIT 10
