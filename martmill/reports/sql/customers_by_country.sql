-- uses: report_customer_sales
SELECT country, count(*) AS customers_count,
       count(*) / (SELECT count(*) FROM report_customer_sales) AS customer_share
FROM report_customer_sales
GROUP BY country
