SELECT column_name, figures.*
FROM (
    UNPIVOT (
        SELECT {
            null_rows: count(*) - count(COLUMNS(*)),
            empty_rows: count(CASE WHEN COLUMNS(*)::TEXT = '' THEN 1 END),
            distinct_values: count(DISTINCT COLUMNS(*)),
            max_length: max(
                CASE WHEN typeof(COLUMNS(*)) = 'VARCHAR' THEN length(COLUMNS(*)::TEXT) END
            )::INTEGER
        }
        FROM raw_sales
    ) ON COLUMNS(*) INTO NAME column_name VALUE figures
)
