SELECT *, rank() OVER (ORDER BY total_sales DESC NULLS FIRST) AS sales_rank
FROM sales_by_known_product_name
QUALIFY sales_rank <= 5
