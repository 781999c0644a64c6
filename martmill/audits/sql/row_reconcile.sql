-- uses: matched_raw_sales
SELECT count(*) AS raw_rows,
       count(*) FILTER (kept) AS fact_rows,
       count(*) FILTER (NOT kept) AS lost_rows,
       ifnull(sum(amount), 0) AS raw_revenue,
       ifnull(sum(amount) FILTER (kept), 0) AS fact_revenue,
       ifnull(sum(amount) FILTER (NOT kept), 0) AS lost_revenue,
       lost_rows = 0 AS balanced
FROM (
    SELECT sale_total_price::DOUBLE AS amount,
           list_count([date_id, customer_id, seller_id, product_id, store_id, supplier_id]) = 6
               AS kept
    FROM matched_raw_sales
)
