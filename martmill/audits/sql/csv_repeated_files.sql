SELECT file_name, min(file_name) OVER same_text AS same_as, count(*) OVER same_text AS copies
FROM csv_files
WHERE instr(content, chr(10)) BETWEEN 1 AND length(content) - 1
WINDOW same_text AS (PARTITION BY content)
QUALIFY file_name <> same_as
