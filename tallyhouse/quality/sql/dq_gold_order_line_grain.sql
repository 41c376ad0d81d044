SELECT order_number, product_key, count(*) AS row_count, count(DISTINCT line) AS distinct_rows,
    sum(sales_amount)::BIGINT AS total_sales
FROM gold_fact_sales AS line
WHERE order_number NOTNULL AND product_key NOTNULL
GROUP BY ALL
HAVING row_count > 1
