-- uses: mart_rows
SELECT report AS collection, array_to_string(parts, ':') AS doc_key, revenue FROM mart_rows
