SELECT this.order_month, this.total_sales, month_ago.total_sales AS prev_month_sales,
    100 * (this.total_sales - prev_month_sales) / nullif(prev_month_sales, 0) AS mom_pct,
    year_ago.total_sales AS prev_year_sales,
    100 * (this.total_sales - prev_year_sales) / nullif(prev_year_sales, 0) AS yoy_pct
FROM trend_monthly AS this
LEFT JOIN trend_monthly AS month_ago ON month_ago.order_month + INTERVAL 1 MONTH = this.order_month
LEFT JOIN trend_monthly AS year_ago ON year_ago.order_month + INTERVAL 1 YEAR = this.order_month
