-- uses: dated_raw_sales
WITH days AS (
    SELECT sale_product_id AS product_id, sale_day, min(product_price)::DOUBLE AS price
    FROM dated_raw_sales
    WHERE sale_product_id IS NOT NULL AND sale_day IS NOT NULL AND product_price IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM days
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY sale_day)
)
SELECT product_id, price, sale_day AS valid_from,
       (SELECT min(sale_day) FROM changes later
        WHERE later.product_id = changes.product_id AND later.sale_day > changes.sale_day
       ) AS valid_to
FROM changes
