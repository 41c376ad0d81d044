-- Figures per customer and per product. Averages are whole cents, so that halves stay exact.
SELECT grouping(product_key) = 1 AS of_customer, customer_key, product_key,
    max(order_date) AS last_day, 2026 * 12 + 1 - max(month_no) AS recency,
    max(month_no) - min(month_no) AS lifespan, greatest(lifespan, 1) AS active_months,
    count(DISTINCT order_number) AS total_orders, count(DISTINCT product_key) AS total_products,
    count(DISTINCT customer_key) AS total_customers,
    sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
    if(total_orders > 0, round(100 * total_sales / total_orders), 0)::BIGINT AS cents_per_order,
    round(100 * total_sales / active_months)::BIGINT AS cents_per_month
FROM wide_sales
WHERE order_date NOTNULL
GROUP BY GROUPING SETS (customer_key, product_key)
