-- uses: report_time_sales
WITH months AS (SELECT *, make_date(year, month, 1) AS start FROM report_time_sales)
SELECT this.year, this.month, this.total_revenue,
       last_month.total_revenue AS previous_month_revenue,
       last_year.total_revenue AS previous_year_revenue,
       CASE WHEN round(previous_month_revenue, 2) <> 0
            THEN this.total_revenue / previous_month_revenue END AS month_ratio,
       CASE WHEN round(previous_year_revenue, 2) <> 0
            THEN this.total_revenue / previous_year_revenue END AS year_ratio
FROM months this
LEFT JOIN months last_month ON last_month.start = this.start - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.start = this.start - INTERVAL 1 YEAR
