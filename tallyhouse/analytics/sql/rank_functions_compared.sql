SELECT *, row_number() OVER (ORDER BY total_orders DESC, customer_key) AS row_num,
    rank() OVER most_first AS rnk, dense_rank() OVER most_first AS dense_rnk
FROM orders_by_customer
WHERE customer_key NOTNULL
WINDOW most_first AS (ORDER BY total_orders DESC)
QUALIFY row_num <= 20
