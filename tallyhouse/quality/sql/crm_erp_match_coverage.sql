WITH crm AS (
    SELECT cst_key AS cid, list(cst_gndr) AS said FROM silver_crm_cust_info GROUP BY ALL),
demographics AS (SELECT cid, list(gen) AS said FROM silver_erp_cust_az12 GROUP BY ALL),
locations AS (SELECT cid, list(cntry) AS said FROM silver_erp_loc_a101 GROUP BY ALL)
SELECT crm.said NOTNULL AS in_crm, demographics.said NOTNULL AS in_demographics,
    locations.said NOTNULL AS in_locations, count(*) AS customer_numbers,
    count(*) FILTER (greatest(len(crm.said), len(demographics.said), len(locations.said)) > 1)
        AS repeated_numbers,
    count(*) FILTER ('Female' IN crm.said AND 'Male' IN demographics.said
        OR 'Male' IN crm.said AND 'Female' IN demographics.said) AS gender_conflicts
FROM crm
FULL JOIN demographics USING (cid)
FULL JOIN locations USING (cid)
WHERE cid NOTNULL
GROUP BY ALL
