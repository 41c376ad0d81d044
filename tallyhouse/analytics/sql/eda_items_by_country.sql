SELECT country, sum(quantity)::BIGINT AS total_sold_items
FROM wide_sales
GROUP BY ALL
