-- uses: report_product_sales
SELECT * FROM report_product_sales
WHERE category_name = 'Food' AND product_name IS NOT NULL
ORDER BY sales_rank, product_name
LIMIT 10
