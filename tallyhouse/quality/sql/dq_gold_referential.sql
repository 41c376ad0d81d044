FROM gold_fact_sales
WHERE (customer_key IN (SELECT customer_key FROM gold_dim_customers)
    AND product_key IN (SELECT product_key FROM gold_dim_products)) IS NOT TRUE
