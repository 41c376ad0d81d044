WITH in_fact AS (
    SELECT unnest(['customer', 'product']) AS entity,
        unnest([count(DISTINCT customer_key), count(DISTINCT product_key)]) AS key_count,
        sum(sales_amount) AS fact_sales
    FROM gold_fact_sales
    WHERE order_date NOTNULL),
report_rows AS (
    SELECT 'customer' AS entity, customer_key AS entity_key, total_sales,
        [avg_order_value, avg_monthly_spend, recency, lifespan] AS figures
    FROM report_customers
    UNION ALL
    SELECT 'product', product_key, total_sales,
        [avg_order_revenue, avg_monthly_orders, avg_monthly_sales, recency, lifespan]
    FROM report_products),
per_key AS (
    SELECT entity, count(*) AS copies, sum(total_sales) AS sales,
        count_if(list_count(figures) < len(figures) OR list_min(figures) < 0) AS insane
    FROM report_rows
    GROUP BY entity, entity_key),
checks (check_name, wanted, found) AS (
    SELECT entity || unnest(['_grain', '_complete', '_reconcile', '_sanity']),
        unnest([0, key_count, fact_sales, 0]),
        unnest([count_if(copies > 1), sum(copies), sum(sales), sum(insane)])
    FROM in_fact
    LEFT JOIN per_key USING (entity)
    GROUP BY entity, key_count, fact_sales
    UNION ALL
    SELECT 'fact_orphans', 0, count(*) FROM dq_gold_referential)
SELECT check_name, ifnull(wanted, 0)::BIGINT AS expected, ifnull(found, 0)::BIGINT AS actual,
    actual - expected AS diff, diff = 0 AS passed
FROM checks
