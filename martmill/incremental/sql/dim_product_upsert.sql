-- uses: dim_product
WITH incoming AS (
    SELECT product_id, struct_pack(product_name, price, quantity, rating, reviews) AS fresh
    FROM dim_product
), kept AS (
    SELECT product_id, struct_pack(product_name, price, quantity, rating, reviews) AS earlier
    FROM wh_product
)
SELECT product_id, unnest(ifnull(fresh, earlier)),
       CASE WHEN earlier IS NULL THEN 'inserted'
            WHEN fresh IS NULL THEN 'kept'
            WHEN fresh IS DISTINCT FROM earlier THEN 'updated'
            ELSE 'unchanged' END AS action
FROM incoming
FULL JOIN kept USING (product_id)
WHERE product_id IS NOT NULL
