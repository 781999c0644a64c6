-- uses: report_product_quality
SELECT product_id, product_name, category_name, rating, reviews_count,
       rank() OVER (ORDER BY reviews_count DESC)::INTEGER AS reviews_rank
FROM report_product_quality
WHERE reviews_count IS NOT NULL
QUALIFY reviews_rank <= 10
