-- uses: csv_records, csv_load_report
SELECT file_name,
       TRY_CAST(fields[1] AS BIGINT) AS id,
       fields[2] AS customer_first_name,
       fields[3] AS customer_last_name,
       TRY_CAST(fields[4] AS INTEGER) AS customer_age,
       fields[5] AS customer_email,
       fields[6] AS customer_country,
       fields[7] AS customer_postal_code,
       fields[8] AS customer_pet_type,
       fields[9] AS customer_pet_name,
       fields[10] AS customer_pet_breed,
       fields[11] AS seller_first_name,
       fields[12] AS seller_last_name,
       fields[13] AS seller_email,
       fields[14] AS seller_country,
       fields[15] AS seller_postal_code,
       fields[16] AS product_name,
       fields[17] AS product_category,
       TRY_CAST(fields[18] AS FLOAT) AS product_price,
       TRY_CAST(fields[19] AS INTEGER) AS product_quantity,
       fields[20] AS sale_date,
       TRY_CAST(fields[21] AS BIGINT) AS sale_customer_id,
       TRY_CAST(fields[22] AS BIGINT) AS sale_seller_id,
       TRY_CAST(fields[23] AS BIGINT) AS sale_product_id,
       TRY_CAST(fields[24] AS INTEGER) AS sale_quantity,
       TRY_CAST(fields[25] AS FLOAT) AS sale_total_price,
       fields[26] AS store_name,
       fields[27] AS store_location,
       fields[28] AS store_city,
       fields[29] AS store_state,
       fields[30] AS store_country,
       fields[31] AS store_phone,
       fields[32] AS store_email,
       fields[33] AS pet_category,
       TRY_CAST(fields[34] AS FLOAT) AS product_weight,
       fields[35] AS product_color,
       fields[36] AS product_size,
       fields[37] AS product_brand,
       fields[38] AS product_material,
       fields[39] AS product_description,
       TRY_CAST(fields[40] AS FLOAT) AS product_rating,
       TRY_CAST(fields[41] AS INTEGER) AS product_reviews,
       fields[42] AS product_release_date,
       fields[43] AS product_expiry_date,
       fields[44] AS supplier_name,
       fields[45] AS supplier_contact,
       fields[46] AS supplier_email,
       fields[47] AS supplier_phone,
       fields[48] AS supplier_address,
       fields[49] AS supplier_city,
       fields[50] AS supplier_country
FROM csv_records
JOIN csv_load_report USING (file_name)
WHERE accepted
