SELECT fields[1] AS sls_ord_num, fields[2] AS sls_prd_key, fields[3]::BIGINT AS sls_cust_id,
    fields[4]::BIGINT AS sls_order_dt, fields[5]::BIGINT AS sls_ship_dt,
    fields[6]::BIGINT AS sls_due_dt, fields[7]::BIGINT AS sls_sales,
    fields[8]::BIGINT AS sls_quantity, fields[9]::BIGINT AS sls_price
FROM judged_lines
WHERE extract_name = 'sales_details' AND reason ISNULL
