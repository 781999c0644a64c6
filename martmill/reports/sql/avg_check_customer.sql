-- uses: report_customer_sales
SELECT customer_id, orders_count, avg_check FROM report_customer_sales
