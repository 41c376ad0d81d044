WITH compared AS (
    SELECT *, [sls_order_dt, sls_ship_dt, sls_due_dt] AS numbers,
        list_transform(numbers, lambda n, i: if(
            n BETWEEN if(i = 1, 19000101, 10000000) AND if(i = 1, 20500101, 99999999),
            try_strptime(n::VARCHAR, '%Y%m%d'), NULL)) AS days,
        ifnull(abs(sls_price) * sls_quantity, if(sls_sales > 0, sls_sales, NULL)) AS amount,
        if(sls_price > 0, sls_price,
            if(sls_quantity = 0, NULL, round(sls_sales / sls_quantity)::BIGINT)) AS price
    FROM crm_sales_details)
SELECT date_trunc('month', days[1])::DATE AS order_month, count(*) AS row_count,
    count(*) FILTER (list_count(days) < list_count(numbers)) AS dates_nulled,
    count(*) FILTER (price IS DISTINCT FROM sls_price) AS prices_changed,
    count(*) FILTER (amount IS DISTINCT FROM sls_sales) AS amounts_changed,
    ifnull(sum(sls_sales), 0)::BIGINT AS raw_sales, ifnull(sum(amount), 0)::BIGINT AS clean_sales,
    clean_sales - raw_sales AS sales_shift
FROM compared
GROUP BY order_month
