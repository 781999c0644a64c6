-- uses: report_supplier_sales
SELECT * FROM report_supplier_sales
ORDER BY revenue_rank, supplier_name NULLS FIRST, supplier_country
LIMIT 5
