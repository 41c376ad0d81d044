FROM orders_by_customer
WHERE customer_key NOTNULL
ORDER BY total_orders, customer_key
LIMIT 3
