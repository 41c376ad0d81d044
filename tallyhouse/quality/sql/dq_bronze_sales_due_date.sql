SELECT sls_ord_num, if(sls_due_dt = 0, NULL, sls_due_dt) AS sls_due_dt
FROM crm_sales_details
WHERE crm_sales_details.sls_due_dt NOT BETWEEN 19000101 AND 20500101
