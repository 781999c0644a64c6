-- uses: product_facts
SELECT product_id, category_name, cents / 100 AS total_revenue, so_far / total AS cumulative_share,
       CASE WHEN 100 * (so_far - cents) < 80 * total THEN 'A'
            WHEN 100 * (so_far - cents) < 95 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, sum(cents) OVER (ORDER BY cents DESC, product_id) AS so_far,
           sum(cents) OVER () AS total
    FROM (SELECT product_id, category_name, sum(round(total_price * 100)::HUGEINT) AS cents
          FROM product_facts GROUP BY ALL)
    WHERE cents > 0
)
