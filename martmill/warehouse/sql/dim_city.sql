SELECT DISTINCT dense_rank() OVER (ORDER BY city, state NULLS FIRST) AS city_id, city, state
FROM (SELECT unnest([store_city, supplier_city]) AS city, unnest([store_state, NULL]) AS state
      FROM raw_sales)
WHERE city <> ''
