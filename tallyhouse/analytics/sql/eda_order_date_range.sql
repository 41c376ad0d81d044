SELECT min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
    date_diff('year', first_order_date, last_order_date) AS order_range_years,
    date_diff('month', first_order_date, last_order_date) AS order_range_months
FROM silver_crm_sales_details
