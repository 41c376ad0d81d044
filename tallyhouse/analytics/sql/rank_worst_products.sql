FROM revenue_by_product_name
ORDER BY total_revenue, product_name
LIMIT 5
