-- uses: product_facts
WITH observed AS (
    SELECT category_name, month, 12 * year + month AS x, sum(ifnull(total_price, 0)) AS y
    FROM product_facts
    JOIN wh_date USING (date_id)
    GROUP BY ALL
), trends AS (
    SELECT category_name,
           CASE WHEN count(*) > 1 THEN regr_slope(y, x) ELSE 0 END AS slope,
           CASE WHEN count(*) > 1 THEN regr_intercept(y, x) ELSE min(y) END AS intercept
    FROM observed
    GROUP BY ALL
), effects AS (
    SELECT category_name, month, avg(y - intercept - slope * x) AS effect
    FROM observed
    JOIN trends USING (category_name)
    GROUP BY ALL
), ahead AS (
    SELECT category_name, ((x - 1) // 12)::INTEGER AS year, ((x - 1) % 12 + 1)::INTEGER AS month,
           intercept + slope * x AS trend_revenue
    FROM (SELECT *, (SELECT max(x) FROM observed) + unnest(range(1, 13)) AS x FROM trends)
)
SELECT ahead.*, trend_revenue + ifnull(effect, 0) AS forecast_revenue
FROM ahead
LEFT JOIN effects USING (category_name, month)
