-- uses: matched_raw_sales
SELECT id, sale_date, sale_customer_id, sale_seller_id, sale_product_id,
       date_id IS NULL AS bad_date, customer_id IS NULL AS no_customer,
       seller_id IS NULL AS no_seller, product_id IS NULL AS no_product,
       store_id IS NULL AS no_store, supplier_id IS NULL AS no_supplier
FROM matched_raw_sales
WHERE bad_date OR no_customer OR no_seller OR no_product OR no_store OR no_supplier
