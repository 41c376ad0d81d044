WITH decoded AS (
    SELECT * REPLACE (
        ifnull(prd_cost, 0) AS prd_cost,
        ifnull(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}
            [upper(trim(prd_line, ' '))], 'n/a') AS prd_line)
    FROM crm_prd_info),
placed AS MATERIALIZED (
    SELECT *, row_number() OVER history AS place
    FROM decoded
    WINDOW history AS (
        PARTITION BY prd_key ORDER BY prd_start_dt, prd_id, prd_nm, prd_cost, prd_line))
SELECT this.prd_id, translate(this.prd_key[:5], '-', '_') AS cat_id, this.prd_key[7:] AS prd_key,
    this.prd_nm, this.prd_cost, this.prd_line, this.prd_start_dt::DATE AS prd_start_dt,
    successor.prd_start_dt::DATE - 1 AS prd_end_dt
FROM placed AS this
LEFT JOIN placed AS successor
    ON successor.prd_key IS NOT DISTINCT FROM this.prd_key AND successor.place = this.place + 1
