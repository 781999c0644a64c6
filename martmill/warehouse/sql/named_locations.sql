-- uses: dim_location
SELECT *
FROM dim_location
JOIN dim_country USING (country_id)
LEFT JOIN dim_city USING (city_id)
