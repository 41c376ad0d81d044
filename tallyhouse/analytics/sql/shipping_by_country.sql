SELECT country, order_year, count(*) AS shipped_lines,
    avg(shipping_date - order_date) AS avg_days_to_ship,
    max(shipping_date - order_date) AS max_days_to_ship,
    count(*) FILTER (shipping_date > due_date) AS shipped_after_due
FROM wide_sales
WHERE shipping_date >= order_date
GROUP BY country, order_year
