FROM revenue_by_product_name
ORDER BY total_revenue DESC NULLS FIRST, product_name
LIMIT 5
