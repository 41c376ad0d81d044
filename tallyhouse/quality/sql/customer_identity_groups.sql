-- Each id is tied to the smallest id of its numbers. Ids with no smaller neighbour then spread.
WITH RECURSIVE ties AS (
    SELECT DISTINCT cst_id, min(cst_id) OVER (PARTITION BY cst_key) AS first_id
    FROM crm_cust_info
    WHERE cst_id NOTNULL AND trim(cst_key, ' ') <> ''),
neighbours (cst_id, neighbour) AS (FROM ties UNION SELECT first_id, cst_id FROM ties),
reached (cst_id, origin) AS (
    SELECT cst_id, cst_id
    FROM crm_cust_info
    WHERE cst_id NOTNULL AND cst_id NOT IN (SELECT cst_id FROM ties WHERE first_id < cst_id)
    UNION
    SELECT neighbour, origin FROM reached JOIN neighbours USING (cst_id) WHERE origin < neighbour)
SELECT cst_id, min(origin) AS master_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY cst_id
