WITH dated AS (
    SELECT customer_key, date_trunc('month', order_date)::DATE AS sold_in, sales_amount
    FROM gold_fact_sales
    WHERE order_date NOTNULL AND customer_key NOTNULL),
restated AS (
    SELECT customer_key, order_month, sum(sales_amount) FILTER (sold_in = order_month) AS sales,
        CASE
            WHEN datediff('month', min(sold_in), max(sold_in)) < 12 THEN 'New'
            WHEN sum(sales_amount) IS NULL THEN 'New'
            WHEN sum(sales_amount) > 5000 THEN 'VIP'
            ELSE 'Regular'
        END AS to_segment
    FROM dated
    JOIN (SELECT DISTINCT sold_in AS order_month FROM dated) ON sold_in <= order_month
    GROUP BY customer_key, order_month),
moves AS (
    SELECT *, lag(to_segment) OVER (PARTITION BY customer_key ORDER BY order_month) AS from_segment
    FROM restated)
SELECT order_month, from_segment, to_segment, count(*) AS total_customers,
    coalesce(sum(sales), 0)::BIGINT AS month_sales
FROM moves
GROUP BY ALL
