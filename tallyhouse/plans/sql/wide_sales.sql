-- The fact with its calendar periods and all attributes of both dimensions.
SELECT *, year(order_date) AS order_year, date_trunc('month', order_date)::DATE AS order_month,
    year(order_date) * 12 + month(order_date) AS month_no,
    first_name || ' ' || last_name AS full_name
FROM gold_fact_sales
LEFT JOIN gold_dim_customers USING (customer_key)
LEFT JOIN gold_dim_products USING (product_key)
