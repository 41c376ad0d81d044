WITH steps AS (
    SELECT step_no, table_name, count(line_no) AS data_lines,
        min({'file': file_name, 'line': line_no, 'reason': reason}) FILTER (reason NOTNULL) AS fault
    FROM unnest(['crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_loc_a101',
        'erp_cust_az12', 'erp_px_cat_g1v2']) WITH ORDINALITY AS targets (table_name, step_no)
    LEFT JOIN judged_lines ON extract_name = table_name[5:]
    GROUP BY ALL),
stop AS (SELECT min(step_no) FROM steps WHERE fault NOTNULL)
SELECT step_no, table_name,
    CASE sign(step_no - (FROM stop)) WHEN 0 THEN 'failed' WHEN 1 THEN 'skipped' ELSE 'loaded' END
        AS status,
    if(step_no >= (FROM stop), 0, data_lines) AS row_count,
    if(step_no = (FROM stop), fault.file, NULL) AS error_file,
    if(step_no = (FROM stop), fault.line, NULL) AS error_line,
    if(step_no = (FROM stop), fault.reason, NULL) AS error_reason
FROM steps
