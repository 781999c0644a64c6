-- uses: report_product_quality
SELECT *,
       row_number() OVER (PARTITION BY category_name ORDER BY rating DESC, product_id) AS position
FROM report_product_quality
WHERE rating IS NOT NULL
