SELECT row_number() OVER (ORDER BY customer_id, country, gender, birthdate) AS customer_key, *
FROM (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
        coalesce(cst_gndr, gen, 'n/a'), bdate, cst_create_date
    FROM silver_crm_cust_info
    LEFT JOIN silver_erp_cust_az12 AS demographics (cst_key) USING (cst_key)
    LEFT JOIN silver_erp_loc_a101 AS locations (cst_key) USING (cst_key)
) AS matches (customer_id, customer_number, first_name, last_name, country, marital_status,
    gender, birthdate, create_date)
