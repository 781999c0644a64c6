-- uses: report_product_quality
SELECT side, product_id, product_name, category_name, rating, total_sold
FROM report_product_quality
JOIN (SELECT unnest(['highest', 'lowest']) AS side, unnest([max(rating), min(rating)]) AS rating
      FROM report_product_quality) USING (rating)
