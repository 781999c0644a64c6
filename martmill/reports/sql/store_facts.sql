-- The sales that reach a store and its country.
-- uses: places
SELECT * FROM wh_sales JOIN wh_store USING (store_id) JOIN places USING (location_id)
