SELECT 'report_customers' AS report_name, customer_key AS entity_key,
    customer_name AS entity_name, customer_segment AS segment, total_orders, total_sales
FROM report_customers
UNION ALL
SELECT 'report_products', product_key, product_name, product_segment, total_orders, total_sales
FROM report_products
