-- The locations that reach a country.
SELECT location_id, country, ifnull(city, 'Unknown') AS city
FROM wh_location
JOIN wh_country USING (country_id)
LEFT JOIN wh_city USING (city_id)
