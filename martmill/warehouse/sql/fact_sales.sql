-- uses: matched_raw_sales
SELECT row_number() OVER (
           ORDER BY id NULLS FIRST, sale_date, customer_id, seller_id, product_name NULLS FIRST,
                    product_id, store_id, supplier_id, sale_quantity NULLS FIRST,
                    sale_total_price NULLS FIRST
       ) AS sale_id,
       date_id, customer_id, seller_id, product_id, store_id, supplier_id,
       sale_quantity AS quantity, sale_total_price::DOUBLE AS total_price
FROM matched_raw_sales
WHERE list_count([date_id, customer_id, seller_id, product_id, store_id, supplier_id]) = 6
