SELECT order_month, count(*) AS row_count,
    count(*) FILTER (sales_amount + quantity + price ISNULL) AS amount_unknown,
    count(*) FILTER (sales_amount <> quantity::HUGEINT * price) AS amount_wrong,
    count(*) FILTER (list_count([order_date, shipping_date, due_date]) < 3) AS date_unknown,
    count(*) FILTER (shipping_date < order_date) AS shipped_before_order,
    count(*) FILTER (shipping_date > due_date) AS shipped_after_due
FROM wide_sales
GROUP BY ALL
