-- The sales that reach a product, a supplier and the supplier's country.
-- uses: places
SELECT name AS supplier_name, country AS supplier_country, product_id, price, total_price
FROM wh_sales
JOIN wh_product USING (product_id)
JOIN wh_supplier USING (supplier_id)
JOIN places USING (location_id)
