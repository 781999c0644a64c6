SELECT DISTINCT dense_rank() OVER (ORDER BY country) AS country_id, country
FROM (SELECT unnest([customer_country, seller_country, store_country, supplier_country]) AS country
      FROM raw_sales)
WHERE country <> ''
