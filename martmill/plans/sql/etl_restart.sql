-- uses: warehouse_build, published_from_raw
SELECT 'warehouse' AS target, table_name, row_count FROM warehouse_build
UNION ALL
SELECT store, report, row_count FROM published_from_raw
