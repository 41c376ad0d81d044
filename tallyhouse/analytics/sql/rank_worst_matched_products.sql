FROM sales_by_known_product_name
QUALIFY rank() OVER (ORDER BY total_sales) <= 5
