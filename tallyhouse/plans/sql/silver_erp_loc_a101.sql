SELECT translate(cid, '-', '') AS cid,
    coalesce(MAP {'DE': 'Germany', 'US': 'United States', 'USA': 'United States'}[upper(given)],
        nullif(given, ''), 'n/a') AS cntry
FROM (SELECT cid, trim(cntry, ' ') AS given FROM erp_loc_a101)
