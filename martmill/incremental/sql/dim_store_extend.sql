SELECT store_id, store_name, email, false AS is_new FROM wh_store
UNION ALL
SELECT (SELECT ifnull(max(store_id), 0) FROM wh_store)
           + row_number() OVER (ORDER BY store_name NULLS FIRST, store_email NULLS FIRST),
       store_name, store_email, true
FROM (
    SELECT store_name, store_email FROM raw_sales WHERE store_country <> '' AND store_city <> ''
    EXCEPT
    SELECT store_name, email FROM wh_store
)
