SELECT *, count(*) AS duplicate_count
FROM (
    SELECT unnest(['customer_key', 'customer_id']) AS column_name,
        unnest([customer_key, customer_id])::VARCHAR AS key_value
    FROM gold_dim_customers
    UNION ALL
    SELECT unnest(['product_key', 'product_number']), unnest([product_key::VARCHAR, product_number])
    FROM gold_dim_products)
GROUP BY ALL
HAVING duplicate_count > 1
