-- uses: mart_key_check
SELECT report, true AS present, row_count, row_count > 0 AS has_rows, covered_sales,
       (SELECT count(*) FROM wh_sales) - covered_sales AS lost_sales
FROM mart_key_check
JOIN (
    SELECT 'report_product_sales' AS report, count(*) AS covered_sales FROM product_facts
    UNION ALL SELECT 'report_product_quality', count(*) FROM product_facts
    UNION ALL SELECT 'report_time_sales', count(*) FROM dated_facts
    UNION ALL SELECT 'report_store_sales', count(*) FROM store_facts
    UNION ALL SELECT 'report_supplier_sales', count(*) FROM supplier_facts
    UNION ALL
    SELECT 'report_customer_sales', count(*)
    FROM wh_sales JOIN wh_customer USING (customer_id) JOIN places USING (location_id)
) USING (report)
