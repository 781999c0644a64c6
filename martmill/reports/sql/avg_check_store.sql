-- uses: report_store_sales
SELECT store_name, city, country, orders_count, avg_check FROM report_store_sales
