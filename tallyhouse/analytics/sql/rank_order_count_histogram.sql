SELECT total_orders, count(*) AS customers
FROM orders_by_customer
GROUP BY ALL
