SELECT age_group, gender, count(*) AS total_customers, sum(total_orders)::BIGINT AS total_orders,
    sum(total_sales)::BIGINT AS total_sales
FROM report_customers
JOIN gold_dim_customers USING (customer_key)
GROUP BY age_group, gender
