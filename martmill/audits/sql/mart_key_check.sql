-- uses: mart_names, mart_rows
SELECT report,
       count(has_key) AS row_count,
       count(*) FILTER (NOT has_key) AS null_key_rows,
       count(*) FILTER (has_key) - count(DISTINCT store_key) FILTER (has_key) AS duplicate_rows,
       count(DISTINCT store_key[1]) FILTER (has_key) AS partitions_count,
       ifnull(max(partition_rows) FILTER (has_key), 0) AS largest_partition_rows,
       null_key_rows = 0 AND duplicate_rows = 0 AS publishable
FROM mart_names
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY report, has_key, store_key[1]) AS partition_rows
    FROM mart_rows
) USING (report)
GROUP BY report
