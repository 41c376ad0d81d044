SELECT order_month, sum(sales_amount)::BIGINT AS monthly_sales,
    (sum(monthly_sales) OVER (ORDER BY order_month))::BIGINT AS running_total_sales,
    (avg(avg(price)) OVER (ORDER BY order_month ROWS 2 PRECEDING))::DECIMAL(28, 9)::DECIMAL(18, 2)
        AS moving_avg_price_3m
FROM wide_sales
WHERE order_month NOTNULL
GROUP BY order_month
