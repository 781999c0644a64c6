WITH links (link, parent) AS (
    VALUES ('wh_customer.location_id', 'location'), ('wh_store.location_id', 'location'),
           ('wh_supplier.location_id', 'location'), ('wh_location.country_id', 'country'),
           ('wh_location.city_id', 'city'), ('wh_product.category_id', 'category'),
           ('wh_product.release_date_id', 'date'), ('wh_product.expiry_date_id', 'date')
), used (link, id) AS (
    SELECT 'wh_customer.location_id', location_id FROM wh_customer
    UNION ALL SELECT 'wh_store.location_id', location_id FROM wh_store
    UNION ALL SELECT 'wh_supplier.location_id', location_id FROM wh_supplier
    UNION ALL SELECT 'wh_location.country_id', country_id FROM wh_location
    UNION ALL SELECT 'wh_location.city_id', city_id FROM wh_location
    UNION ALL SELECT 'wh_product.category_id', category_id FROM wh_product
    UNION ALL SELECT 'wh_product.release_date_id', release_date_id FROM wh_product
    UNION ALL SELECT 'wh_product.expiry_date_id', expiry_date_id FROM wh_product
), known (parent, id) AS (
    SELECT 'location', location_id FROM wh_location
    UNION ALL SELECT 'country', country_id FROM wh_country
    UNION ALL SELECT 'city', city_id FROM wh_city
    UNION ALL SELECT 'category', category_id FROM wh_category
    UNION ALL SELECT 'date', date_id FROM wh_date
)
SELECT links.link,
       count(used.link) AS child_rows,
       count(used.link) - count(used.id) AS null_rows,
       count(used.id) FILTER (known.id IS NULL) AS broken_rows,
       count(DISTINCT used.id) FILTER (known.id IS NULL) AS missing_ids
FROM links
LEFT JOIN used ON used.link = links.link
LEFT JOIN known ON known.parent = links.parent AND known.id = used.id
GROUP BY links.link
