-- What the stores hold when the marts read the tables built from the raw sales.
-- uses: fact_sales as wh_sales, dim_customer as wh_customer, dim_product as wh_product
-- uses: dim_store as wh_store, dim_supplier as wh_supplier, dim_location as wh_location
-- uses: dim_date as wh_date, dim_city as wh_city, dim_country as wh_country
-- uses: built_categories as wh_category, marts_publish
SELECT * FROM marts_publish
