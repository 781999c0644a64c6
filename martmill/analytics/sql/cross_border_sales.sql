-- uses: places
SELECT supplier_country, store_country, count(*) AS orders_count, sum(total_price) AS total_revenue,
       count(*) FILTER (customer_country <> store_country) AS foreign_customer_orders
FROM wh_sales
LEFT JOIN (SELECT supplier_id, country AS supplier_country
           FROM wh_supplier JOIN places USING (location_id)) USING (supplier_id)
LEFT JOIN (SELECT store_id, country AS store_country
           FROM wh_store JOIN places USING (location_id)) USING (store_id)
LEFT JOIN (SELECT customer_id, country AS customer_country
           FROM wh_customer JOIN places USING (location_id)) USING (customer_id)
GROUP BY ALL
