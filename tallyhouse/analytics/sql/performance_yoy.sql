WITH yearly AS (
    SELECT order_year, product_name, sum(sales_amount)::BIGINT AS current_sales,
        sum(current_sales) OVER same_name AS all_sales,
        count(current_sales) OVER same_name AS selling_years,
        lag(current_sales) OVER (same_name ORDER BY order_year) AS py_sales
    FROM wide_sales
    WHERE order_year NOTNULL
    GROUP BY order_year, product_name
    WINDOW same_name AS (PARTITION BY product_name))
SELECT order_year, product_name, current_sales,
    (round(100 * all_sales / selling_years)::BIGINT * 0.01)::DECIMAL(18, 2) AS avg_sales,
    (current_sales * selling_years - all_sales) / selling_years AS diff_avg,
    CASE sign(diff_avg) WHEN 1 THEN 'Above Avg' WHEN -1 THEN 'Below Avg' ELSE 'Avg' END
        AS avg_change,
    py_sales, current_sales - py_sales AS diff_py,
    CASE
        WHEN py_sales ISNULL THEN 'No Prior Year'
        WHEN diff_py > 0 THEN 'Increase'
        WHEN diff_py < 0 THEN 'Decrease'
        ELSE 'No Change'
    END AS py_change
FROM yearly
