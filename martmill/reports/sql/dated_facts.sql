-- The sales that reach a date.
SELECT * FROM wh_sales JOIN wh_date USING (date_id)
