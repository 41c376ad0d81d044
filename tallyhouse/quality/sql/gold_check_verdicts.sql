SELECT *, actual = expected AS passed
FROM (
    SELECT column_name || '_unique' AS check_name, 0::BIGINT AS expected,
        count(duplicate_count) AS actual
    FROM unnest(['customer_key', 'customer_id', 'product_key', 'product_number'])
        AS checked (column_name)
    LEFT JOIN dq_gold_duplicate_keys USING (column_name)
    GROUP BY column_name
    UNION ALL
    SELECT 'gender_values', 0, count(*) FROM gold_dim_customers
    WHERE (gender IN ('Female', 'Male', 'n/a')) IS NOT TRUE
    UNION ALL
    SELECT 'fact_grain', (SELECT count(*) FROM crm_sales_details), count(*) FROM gold_fact_sales
    UNION ALL
    SELECT 'referential', 0, count(*) FROM dq_gold_referential
    UNION ALL
    SELECT 'missing_customer_key', 0, count(*) FROM gold_fact_sales WHERE customer_key ISNULL
    UNION ALL
    SELECT 'missing_product_key', 0, count(*) FROM gold_fact_sales WHERE product_key ISNULL)
