SELECT this.order_month, this.total_sales AS monthly_sales,
    sum(earlier.total_sales)::BIGINT AS ytd_sales
FROM trend_monthly AS this
JOIN trend_monthly AS earlier
    ON earlier.order_month BETWEEN date_trunc('year', this.order_month) AND this.order_month
GROUP BY ALL
