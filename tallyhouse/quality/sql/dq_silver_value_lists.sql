SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name,
    cst_marital_status AS column_value
FROM silver_crm_cust_info
UNION SELECT 'crm_prd_info', 'prd_line', prd_line FROM silver_crm_prd_info
UNION SELECT 'erp_cust_az12', 'gen', gen FROM silver_erp_cust_az12
UNION SELECT 'erp_loc_a101', 'cntry', cntry FROM silver_erp_loc_a101
UNION SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM silver_erp_px_cat_g1v2
