SELECT row_number() OVER (ORDER BY start_date, product_number, matches) AS product_key, *
FROM (
    SELECT prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line,
        prd_start_dt
    FROM (FROM silver_crm_prd_info WHERE prd_end_dt ISNULL)
    LEFT JOIN silver_erp_px_cat_g1v2 AS categories (cat_id) USING (cat_id)
) AS matches (product_id, product_number, product_name, category_id, category, subcategory,
    maintenance, cost, product_line, start_date)
