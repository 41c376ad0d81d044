SELECT category, total_revenue AS total_sales,
    (sum(total_revenue) OVER ())::BIGINT AS overall_sales,
    (round(10000 * total_sales / nullif(overall_sales, 0))::BIGINT * 0.01)::DECIMAL(18, 2)
        AS pct_of_total,
    pct_of_total || '%' AS pct_of_total_label
FROM eda_revenue_by_category
