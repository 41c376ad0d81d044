SELECT country, order_year, product_key, product_name, sum(sales_amount)::BIGINT AS total_sales,
    rank() OVER (market ORDER BY total_sales DESC) AS sales_rank,
    100 * total_sales / nullif(sum(total_sales) OVER market, 0) AS pct_of_market
FROM wide_sales
WHERE order_year NOTNULL AND product_key NOTNULL AND sales_amount NOTNULL
GROUP BY country, order_year, product_key, product_name
WINDOW market AS (PARTITION BY country, order_year)
QUALIFY sales_rank <= 5
