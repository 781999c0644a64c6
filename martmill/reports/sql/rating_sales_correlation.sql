-- uses: report_product_quality
SELECT CASE WHEN category_name IS NULL THEN 'all' ELSE 'category' END AS scope, category_name,
       count(*) AS products_count,
       CASE WHEN count(DISTINCT rating) > 1 AND count(DISTINCT total_sold) > 1
            THEN corr(rating, total_sold) ELSE 0 END AS correlation
FROM report_product_quality
WHERE rating IS NOT NULL AND total_sold IS NOT NULL
GROUP BY ROLLUP (category_name)
