-- uses: csv_records
SELECT file_name,
       count(record_number) AS records,
       count(*) FILTER (is_bad) AS bad_records,
       bad_records = 0 AS accepted,
       CASE WHEN accepted THEN records ELSE 0 END AS loaded_rows
FROM csv_files
LEFT JOIN csv_records USING (file_name)
GROUP BY file_name
