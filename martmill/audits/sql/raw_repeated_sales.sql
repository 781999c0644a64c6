SELECT id, sale_date, sale_customer_id, sale_product_id, copies,
       (copies - 1) * sale_total_price::DOUBLE AS repeated_revenue
FROM (SELECT *, count(*) AS copies FROM raw_sales GROUP BY ALL)
WHERE copies > 1
