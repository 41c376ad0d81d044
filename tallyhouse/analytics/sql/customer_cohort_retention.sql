WITH first_orders AS (
    SELECT customer_key, min(order_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM wide_sales
    WHERE customer_key NOTNULL
    GROUP BY customer_key)
SELECT cohort_month, date_diff('month', cohort_month, order_month) AS months_since,
    count(DISTINCT customer_key) AS active_customers, sum(sales_amount)::BIGINT AS total_sales,
    100 * active_customers / min(cohort_size) AS retention_pct
FROM wide_sales
JOIN first_orders USING (customer_key)
WHERE order_month NOTNULL
GROUP BY cohort_month, months_since
