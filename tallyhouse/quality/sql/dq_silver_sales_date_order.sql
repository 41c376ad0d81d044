FROM silver_crm_sales_details
WHERE sls_order_dt > list_min([sls_ship_dt, sls_due_dt])
