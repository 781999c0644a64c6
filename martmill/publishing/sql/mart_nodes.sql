-- uses: mart_edges
SELECT label, array_to_string(parts, ':') AS node_key, revenue
FROM mart_rows
JOIN mart_names USING (report)
UNION ALL
SELECT DISTINCT to_label, to_key, NULL FROM mart_edges WHERE to_label <> 'Product'
