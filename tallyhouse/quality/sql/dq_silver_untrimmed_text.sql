SELECT *, count(*) AS row_count
FROM (
    SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS column_value
    FROM silver_crm_cust_info
    UNION ALL
    SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM silver_crm_prd_info
    UNION ALL
    SELECT 'erp_px_cat_g1v2', unnest(['cat', 'subcat', 'maintenance']),
        unnest([cat, subcat, maintenance])
    FROM silver_erp_px_cat_g1v2)
WHERE regexp_matches(column_value, '^ | $')
GROUP BY ALL
