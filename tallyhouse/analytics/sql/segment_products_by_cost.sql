SELECT
    CASE
        WHEN cost > 1000 THEN 'Above 1000'
        WHEN cost > 500 THEN '501-1000'
        WHEN cost >= 100 THEN '100-500'
        ELSE 'Below 100'
    END AS cost_range,
    count(*) AS total_products
FROM gold_dim_products
GROUP BY ALL
