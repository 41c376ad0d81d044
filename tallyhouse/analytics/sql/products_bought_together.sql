WITH items AS (
    SELECT DISTINCT order_number, product_number
    FROM gold_fact_sales
    JOIN gold_dim_products USING (product_key)
    WHERE order_number NOTNULL),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_number) AS orders FROM items)
SELECT one.product_number, other.product_number AS other_number, count(*) AS pair_orders,
    one.orders AS product_orders, other.orders AS other_orders,
    count(*) / one.orders AS confidence,
    confidence / other.orders * (SELECT count(DISTINCT order_number) FROM items) AS lift
FROM counted AS one
JOIN counted AS other USING (order_number)
WHERE one.product_number <> other.product_number
GROUP BY one.product_number, other.product_number, one.orders, other.orders
HAVING count(*) >= 2
