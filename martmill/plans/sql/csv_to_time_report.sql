-- uses: csv_load as raw_sales, fact_sales as wh_sales, dim_date as wh_date, report_time_sales
SELECT * FROM report_time_sales
