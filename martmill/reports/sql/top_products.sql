-- uses: report_product_sales
SELECT * FROM report_product_sales
ORDER BY sales_rank, product_name NULLS FIRST, category_name
LIMIT 10
