SELECT customer_segment, count(customer_key) AS total_customers
FROM report_customers
GROUP BY ALL
