SELECT report_name,
    row_number() OVER (PARTITION BY report_name ORDER BY total_sales DESC NULLS FIRST, entity_key)
        AS row_num,
    * EXCLUDE (report_name)
FROM report_entries
QUALIFY row_num <= 10
