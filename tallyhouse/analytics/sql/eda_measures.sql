SELECT sum(sales_amount)::BIGINT AS total_sales, sum(quantity)::BIGINT AS total_quantity,
    avg(price) AS avg_price, count(order_number) AS total_order_lines,
    count(DISTINCT order_number) AS total_orders,
    (SELECT count(*) FROM gold_dim_products) AS total_products,
    (SELECT count(*) FROM gold_dim_customers) AS total_customers,
    count(DISTINCT customer_key) AS total_ordering_customers
FROM gold_fact_sales
