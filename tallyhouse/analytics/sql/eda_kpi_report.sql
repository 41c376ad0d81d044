SELECT
    unnest(['Total Sales', 'Total Quantity', 'Average Price', 'Total Orders', 'Total Products',
        'Total Customers', 'Ordering Customers']) AS measure_name,
    unnest([total_sales, total_quantity,
        (SELECT round(100 * sum(price) / count(price))::BIGINT * 0.01 FROM gold_fact_sales),
        total_orders, total_products, total_customers, total_ordering_customers])::DECIMAL(18, 2)
        AS measure_value
FROM eda_measures
