SELECT ['year,country,category', 'year,country', 'year,category', 'year', 'country,category',
        'country', 'category', 'all'][1 + grouping(order_year, country, category)] AS grouped_by,
    order_year, country, category, sum(sales_amount)::BIGINT AS total_sales,
    sum(quantity)::BIGINT AS total_quantity, count(DISTINCT order_number) AS total_orders,
    count(DISTINCT customer_key) AS total_customers
FROM wide_sales
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
