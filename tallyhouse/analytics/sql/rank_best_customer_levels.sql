SELECT customer_key, full_name AS customer_name, total_revenue AS total_sales,
    dense_rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS sales_rank
FROM eda_revenue_by_customer
WHERE customer_key NOTNULL
QUALIFY sales_rank <= 10
