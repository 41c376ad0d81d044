SELECT DISTINCT ON (cst_id) *
FROM (
    SELECT * REPLACE (
        trim(cst_firstname, ' ') AS cst_firstname,
        trim(cst_lastname, ' ') AS cst_lastname,
        MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))]
            AS cst_marital_status,
        MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))] AS cst_gndr)
    FROM crm_cust_info
    WHERE cst_id NOTNULL)
ORDER BY cst_create_date DESC NULLS FIRST, cst_key, cst_firstname, cst_lastname,
    cst_marital_status, cst_gndr
