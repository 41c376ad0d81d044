SELECT product_key, product_name, category, subcategory,
    if(total_sales <= 90000, 'Low Performance',
        if(total_sales <= 130000, 'Mid Performance', 'High Performance')) AS product_segment,
    last_day AS last_sale_date, recency, total_orders, total_sales, total_quantity,
    total_customers, lifespan, (cents_per_order * 0.01)::DECIMAL(18, 2) AS avg_order_revenue,
    (round(100 * total_orders / active_months)::BIGINT * 0.01)::DECIMAL(18, 2)
        AS avg_monthly_orders,
    (cents_per_month * 0.01)::DECIMAL(18, 2) AS avg_monthly_sales
FROM trading_histories
JOIN gold_dim_products USING (product_key)
