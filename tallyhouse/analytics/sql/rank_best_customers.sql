FROM eda_revenue_by_customer
ORDER BY total_revenue DESC NULLS FIRST, customer_key
LIMIT 10
