-- uses: published_from_raw
SELECT report AS table_name, row_count, revenue FROM published_from_raw WHERE store = 'sorted'
UNION ALL SELECT 'raw_sales', count(*), sum(sale_total_price::DOUBLE) FROM raw_sales
UNION ALL SELECT 'fact_sales', count(*), sum(total_price) FROM fact_sales
