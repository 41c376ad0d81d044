SELECT fields[1] AS cid, fields[2]::DATE AS bdate, fields[3] AS gen
FROM judged_lines
WHERE extract_name = 'cust_az12' AND reason ISNULL
