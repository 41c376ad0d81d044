SELECT product_name, sum(sales_amount)::BIGINT AS total_sales
FROM wide_sales
WHERE product_key NOTNULL
GROUP BY ALL
