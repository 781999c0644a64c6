SELECT entity, natural_id, count(*) AS versions_count, sum(copies)::BIGINT AS row_count,
       max(copies) AS top_version_rows
FROM (
    SELECT 'customer' AS entity, sale_customer_id AS natural_id, count(*) AS copies
    FROM raw_sales
    GROUP BY natural_id, customer_first_name, customer_last_name, customer_email, customer_country
    UNION ALL
    SELECT 'seller', sale_seller_id, count(*)
    FROM raw_sales
    GROUP BY sale_seller_id, seller_first_name, seller_last_name, seller_email, seller_country
    UNION ALL
    SELECT 'product', sale_product_id, count(*)
    FROM raw_sales
    GROUP BY sale_product_id, product_name, product_category, product_brand, product_price
)
WHERE natural_id IS NOT NULL
GROUP BY entity, natural_id
HAVING count(*) > 1
