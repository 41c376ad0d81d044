SELECT fields[1] AS cid, fields[2] AS cntry
FROM judged_lines
WHERE extract_name = 'loc_a101' AND reason ISNULL
