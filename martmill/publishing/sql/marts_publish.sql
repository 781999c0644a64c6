-- uses: mart_names, mart_rows
SELECT report, store,
       count(has_key) FILTER (has_key OR store = 'sorted') AS row_count,
       sum(revenue) FILTER (has_key OR store = 'sorted') AS revenue,
       count(has_key) FILTER (NOT has_key AND store = 'keyed') AS rejected_rows
FROM (SELECT report, unnest(['sorted', 'keyed']) AS store FROM mart_names)
LEFT JOIN mart_rows USING (report)
GROUP BY ALL
