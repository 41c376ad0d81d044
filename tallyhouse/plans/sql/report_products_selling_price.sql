SELECT product_key, product_name, cost, sum(sales_amount)::BIGINT AS total_sales,
    avg(sales_amount / nullif(quantity, 0)) AS avg_selling_price,
    if(total_sales > 50000, 'High-Performer',
        if(total_sales >= 10000, 'Mid-Range', 'Low-Performer')) AS product_segment
FROM wide_sales
WHERE order_date NOTNULL AND product_key NOTNULL
GROUP BY product_key, product_name, cost
