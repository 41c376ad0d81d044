SELECT customer_key, customer_number, concat(first_name, ' ', last_name) AS customer_name,
    2026 - year(birthdate) AS age,
    CASE
        WHEN age >= 50 THEN '50 and above'
        WHEN age >= 40 THEN '40-49'
        WHEN age >= 30 THEN '30-39'
        WHEN age >= 20 THEN '20-29'
        WHEN age NOTNULL THEN 'Under 20'
        ELSE 'Unknown'
    END AS age_group,
    if(lifespan < 12 OR total_sales ISNULL, 'New', if(total_sales > 5000, 'VIP', 'Regular'))
        AS customer_segment,
    last_day AS last_order_date, recency, total_orders, total_sales, total_quantity,
    total_products, lifespan, (cents_per_order * 0.01)::DECIMAL(18, 2) AS avg_order_value,
    (cents_per_month * 0.01)::DECIMAL(18, 2) AS avg_monthly_spend
FROM trading_histories
LEFT JOIN gold_dim_customers USING (customer_key)
WHERE of_customer
