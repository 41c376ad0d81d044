SELECT *, dense_rank() OVER (ORDER BY total_orders) AS order_level
FROM orders_by_customer
WHERE customer_key NOTNULL
QUALIFY order_level <= 3
