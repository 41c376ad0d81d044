SELECT category, count(*) AS total_products,
    (round(100 * sum(cost) / count(*))::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_cost
FROM gold_dim_products
GROUP BY ALL
