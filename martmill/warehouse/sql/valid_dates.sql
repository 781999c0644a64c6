-- Each date text of the raw table that names a day, and that day.
SELECT text, day
FROM (
    SELECT text, try_strptime(text, '%m/%d/%Y')::DATE AS day
    FROM (SELECT DISTINCT unnest([sale_date, product_release_date, product_expiry_date]) AS text
          FROM raw_sales)
)
WHERE regexp_full_match(text, '\d{1,2}/\d{1,2}/\d{4}') AND year(day) >= 1
