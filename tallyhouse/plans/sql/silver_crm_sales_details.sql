SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    if(days[1] BETWEEN DATE '1900-01-01' AND DATE '2050-01-01', days[1], NULL) AS sls_order_dt,
    days[2] AS sls_ship_dt, days[3] AS sls_due_dt,
    amount AS sls_sales, sls_quantity, price AS sls_price
FROM (
    SELECT *,
        [if(n BETWEEN 10000000 AND 99999999, try_strptime(n::VARCHAR, '%Y%m%d')::DATE, NULL)
            FOR n IN [sls_order_dt, sls_ship_dt, sls_due_dt]] AS days,
        ifnull(abs(sls_price) * sls_quantity, if(sls_sales > 0, sls_sales, NULL)) AS amount,
        if(sls_price > 0, sls_price,
            if(sls_quantity = 0, NULL, round(sls_sales / sls_quantity)::BIGINT)) AS price
    FROM crm_sales_details)
