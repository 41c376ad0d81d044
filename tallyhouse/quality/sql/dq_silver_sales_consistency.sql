SELECT sls_sales, sls_quantity, sls_price
FROM silver_crm_sales_details
WHERE (sls_quantity > 0 AND sls_price > 0 AND sls_quantity::HUGEINT * sls_price = sls_sales)
    IS NOT TRUE
GROUP BY ALL
