SELECT 'customer_id' AS column_name, sls_cust_id::VARCHAR AS key_value, count(*) AS order_lines,
    sum(sls_sales)::BIGINT AS total_sales, max(sls_order_dt) AS last_order_date
FROM silver_crm_sales_details
ANTI JOIN gold_dim_customers ON customer_id = sls_cust_id
GROUP BY sls_cust_id
UNION ALL
SELECT 'product_number', sls_prd_key, count(*), sum(sls_sales)::BIGINT, max(sls_order_dt)
FROM silver_crm_sales_details
ANTI JOIN gold_dim_products ON product_number = sls_prd_key
GROUP BY sls_prd_key
