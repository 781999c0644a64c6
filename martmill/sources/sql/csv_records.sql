-- Each record's fields and whether it is bad. A line starts a record if the lines before it hold
-- an even number of quotes.
WITH lines AS (
    SELECT file_name, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_number
    FROM (SELECT file_name, regexp_extract_all(content, '[^\n]*\n|[^\n]+')[2:] AS parts
          FROM csv_files)
), opened AS (
    SELECT *, coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (
        PARTITION BY file_name ORDER BY line_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS starts_record
    FROM lines
), records AS (
    SELECT file_name, record_number,
           regexp_replace(string_agg(line, '' ORDER BY line_number), '\r?\n\z', '') AS record
    FROM (SELECT *, count_if(starts_record) OVER (
              PARTITION BY file_name ORDER BY line_number) AS record_number
          FROM opened)
    GROUP BY file_name, record_number
), split AS (
    SELECT *, [
        CASE WHEN field <> ',' THEN
            replace(regexp_replace(field[2:], '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"') END
        FOR field IN regexp_extract_all(',' || record, ',(?:"[^"]*"|[^",])*')
    ] AS fields
    FROM records
)
SELECT file_name, record_number, fields,
       (length(record) - length(replace(record, '"', ''))) % 2 = 1
       OR len(fields) <> 50
       OR list_bool_or([
           CASE WHEN fields[i] IS NULL THEN false
                WHEN i IN (1, 21, 22, 23) THEN NOT regexp_full_match(fields[i], ' *[+-]?\d+ *')
                    OR TRY_CAST(fields[i] AS BIGINT) IS NULL
                WHEN i IN (4, 19, 24, 41) THEN NOT regexp_full_match(fields[i], ' *[+-]?\d+ *')
                    OR TRY_CAST(fields[i] AS INTEGER) IS NULL
                WHEN i IN (18, 25, 34, 40) THEN NOT regexp_full_match(fields[i], '[ \d.eE+-]+')
                    OR NOT coalesce(isfinite(TRY_CAST(fields[i] AS FLOAT)), false)
                WHEN i = 39 THEN length(fields[i]) > 1024
                ELSE length(fields[i]) > 50 END
           FOR i IN range(1, 51)
       ]) AS is_bad
FROM split
