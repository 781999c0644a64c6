-- uses: mart_rows
SELECT report || ':' || array_to_string(parts, ':') AS record_key, field,
       CASE WHEN json_type(fields, field) = 'VARCHAR' THEN fields ->> field END AS text_value,
       CASE WHEN text_value IS NULL THEN (fields ->> field)::DOUBLE END AS number_value
FROM (SELECT *, unnest(json_keys(fields)) AS field FROM mart_rows)
WHERE json_type(fields, field) <> 'NULL'
