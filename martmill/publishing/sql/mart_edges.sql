-- uses: mart_names, mart_rows
WITH nodes AS (
    SELECT label, parts, [
        ifnull(replace(replace(fields ->> name, '%', '%25'), ':', '%3A'), '%00')
        FOR name IN ['country', 'product_name', 'category_name']
    ] AS mentions
    FROM mart_rows
    JOIN mart_names USING (report)
), links (from_label, source, relation, to_label, target) AS (
    SELECT label, parts, 'IN_CATEGORY', 'Category', parts[2:] FROM nodes WHERE label = 'Product'
    UNION
    SELECT label, parts, 'VARIANT_OF', 'Product', mentions[2:] FROM nodes WHERE label = 'Quality'
    UNION
    SELECT label, parts, 'IN_YEAR', 'Year', parts[:1] FROM nodes WHERE label = 'Month'
    UNION
    SELECT label, parts, 'IN_CITY', 'City', parts[2:] FROM nodes WHERE label = 'Store'
    UNION
    SELECT 'City', parts[2:], 'IN_COUNTRY', 'Country', parts[3:] FROM nodes WHERE label = 'Store'
    UNION
    SELECT label, parts, 'IN_COUNTRY', 'Country', mentions[:1] FROM nodes WHERE label = 'Customer'
    UNION
    SELECT label, parts, 'IN_COUNTRY', 'Country', parts[2:] FROM nodes WHERE label = 'Supplier'
)
SELECT from_label, array_to_string(source, ':') AS from_key, relation,
       to_label, array_to_string(target, ':') AS to_key
FROM links
