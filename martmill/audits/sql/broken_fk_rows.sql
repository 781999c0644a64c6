SELECT count(*) AS fact_rows,
       count(*) FILTER (no_date) AS missing_date,
       count(*) FILTER (no_customer) AS missing_customer,
       count(*) FILTER (no_product) AS missing_product,
       count(*) FILTER (no_store) AS missing_store,
       count(*) FILTER (no_supplier) AS missing_supplier,
       count(*) FILTER (no_date OR no_customer OR no_product OR no_store OR no_supplier)
           AS broken_fk_rows
FROM (
    SELECT NOT EXISTS (FROM wh_date WHERE date_id = sale.date_id) AS no_date,
           NOT EXISTS (FROM wh_customer WHERE customer_id = sale.customer_id) AS no_customer,
           NOT EXISTS (FROM wh_product WHERE product_id = sale.product_id) AS no_product,
           NOT EXISTS (FROM wh_store WHERE store_id = sale.store_id) AS no_store,
           NOT EXISTS (FROM wh_supplier WHERE supplier_id = sale.supplier_id) AS no_supplier
    FROM wh_sales sale
)
