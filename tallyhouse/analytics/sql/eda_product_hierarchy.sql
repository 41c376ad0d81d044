SELECT category, subcategory, product_name
FROM gold_dim_products
GROUP BY ALL
