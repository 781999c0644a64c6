-- Every raw row with the id that it finds in each dimension of the fact, or null.
-- uses: dated_raw_sales, dim_date, dim_customer, dim_seller, dim_product, dim_store, dim_supplier
SELECT sale.*, date_id, customer_id, seller_id, product_id, store_id, supplier_id
FROM dated_raw_sales sale
LEFT JOIN dim_date ON full_date = sale_day
LEFT JOIN dim_customer ON customer_id = sale_customer_id
LEFT JOIN dim_seller ON seller_id = sale_seller_id
LEFT JOIN dim_product ON product_id = sale_product_id
LEFT JOIN dim_store ON dim_store.store_name = sale.store_name AND dim_store.email = store_email
LEFT JOIN dim_supplier ON name = supplier_name AND dim_supplier.email = supplier_email
