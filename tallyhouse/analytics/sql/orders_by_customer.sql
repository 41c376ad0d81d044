SELECT customer_key, full_name, count(DISTINCT order_number) AS total_orders
FROM wide_sales
GROUP BY ALL
