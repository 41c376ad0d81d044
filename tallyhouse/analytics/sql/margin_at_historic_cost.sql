WITH costed AS (
    SELECT sls_prd_key AS product_number, year(sls_order_dt) AS order_year, sls_sales,
        sls_quantity * (
            SELECT prd_cost
            FROM silver_crm_prd_info
            WHERE prd_key = sls_prd_key
                AND sls_order_dt BETWEEN prd_start_dt AND ifnull(prd_end_dt, sls_order_dt)
            ORDER BY prd_start_dt DESC, prd_cost DESC
            LIMIT 1) AS line_cost
    FROM silver_crm_sales_details
    WHERE sls_order_dt NOTNULL AND sls_sales NOTNULL AND sls_quantity NOTNULL)
SELECT product_number, order_year, count(*) AS order_lines, count(line_cost) AS costed_lines,
    (sum(sls_sales) FILTER (line_cost NOTNULL))::BIGINT AS costed_sales,
    sum(line_cost)::BIGINT AS total_cost, costed_sales - total_cost AS margin
FROM costed
GROUP BY product_number, order_year
