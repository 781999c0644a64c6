-- uses: report_product_sales
SELECT product_name, category_name, avg_rating, reviews_count FROM report_product_sales
