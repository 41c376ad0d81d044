SELECT report_name, segment, count(*) AS row_count, sum(total_sales)::BIGINT AS total_sales
FROM report_entries
GROUP BY ALL
