SELECT order_month, sum(sales_amount)::BIGINT AS total_sales,
    count(DISTINCT customer_key) AS total_customers, sum(quantity)::BIGINT AS total_quantity
FROM wide_sales
WHERE order_month NOTNULL
GROUP BY ALL
