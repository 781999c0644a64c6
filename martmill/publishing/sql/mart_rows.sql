-- Every row of the six marts, with its revenue, its store key, its identity and its fields as JSON.
-- uses: report_product_sales, report_customer_sales, report_time_sales
-- uses: report_store_sales, report_supplier_sales, report_product_quality
SELECT report, revenue, store_key, list_count(store_key) = len(store_key) AS has_key, fields,
       [ifnull(replace(replace(part, '%', '%25'), ':', '%3A'), '%00') FOR part IN grain] AS parts
FROM (
    SELECT 'report_product_sales' AS report, total_revenue AS revenue,
           [category_name, sales_rank::TEXT, product_name] AS store_key,
           [product_name, category_name] AS grain, to_json(mart) AS fields
    FROM report_product_sales mart
    UNION ALL
    SELECT 'report_customer_sales', total_spent, [customer_id::TEXT], [customer_id::TEXT],
           to_json(mart)
    FROM report_customer_sales mart
    UNION ALL
    SELECT 'report_time_sales', total_revenue, [year::TEXT, month::TEXT],
           [year::TEXT, month::TEXT], to_json(mart)
    FROM report_time_sales mart
    UNION ALL
    SELECT 'report_store_sales', total_revenue, [country, revenue_rank::TEXT, city, store_name],
           [store_name, city, country], to_json(mart)
    FROM report_store_sales mart
    UNION ALL
    SELECT 'report_supplier_sales', total_revenue,
           [supplier_country, revenue_rank::TEXT, supplier_name],
           [supplier_name, supplier_country], to_json(mart)
    FROM report_supplier_sales mart
    UNION ALL
    SELECT 'report_product_quality', total_revenue, [category_name, rating::TEXT, product_id::TEXT],
           [product_id::TEXT], to_json(mart)
    FROM report_product_quality mart
)
