SELECT country, count(*) AS total_customers
FROM gold_dim_customers
GROUP BY ALL
