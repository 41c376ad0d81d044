SELECT check_name, ifnull(found, 0)::BIGINT AS violations, violations = 0 AS passed
FROM (VALUES
    ('cust_pk', (SELECT count_if(table_name = 'crm_cust_info') FROM dq_silver_primary_keys)),
    ('prd_pk', (SELECT count_if(table_name = 'crm_prd_info') FROM dq_silver_primary_keys)),
    ('cust_key_spaces',
        (SELECT sum(row_count) FROM dq_silver_untrimmed_text WHERE column_name = 'cst_key')),
    ('prd_name_spaces',
        (SELECT sum(row_count) FROM dq_silver_untrimmed_text WHERE column_name = 'prd_nm')),
    ('cat_spaces', (
        SELECT count(*) FROM silver_erp_px_cat_g1v2
        WHERE list_bool_or([regexp_matches(t, '^ | $') FOR t IN [cat, subcat, maintenance]]))),
    ('prd_cost', (SELECT count(*) FROM dq_silver_prd_cost)),
    ('prd_date_order', (SELECT count(*) FROM dq_silver_prd_date_order)),
    ('sales_due_date', (SELECT count(*) FROM dq_bronze_sales_due_date)),
    ('sales_date_order', (SELECT count(*) FROM dq_silver_sales_date_order)),
    ('sales_consistency', (SELECT count(*) FROM dq_silver_sales_consistency)),
    ('birthdate_range', (SELECT count(*) FROM dq_silver_birthdate_range))
) AS checks (check_name, found)
