-- Each data line of an upload with its unquoted fields, and a reason if it is bad.
-- An extract's kinds name its fields: integer, string, date or timestamp.
WITH extracts (extract_name, kinds) AS (
    VALUES ('cust_info', 'isssssd'), ('prd_info', 'issistt'), ('sales_details', 'ssiiiiiii'),
        ('loc_a101', 'ss'), ('cust_az12', 'sds'), ('px_cat_g1v2', 'ssss')),
split AS (
    SELECT *, '("(?:[^"]|"")*"|[^,"][^,]*|),' AS field,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), nullif(f, ''))
            FOR f IN regexp_extract_all(line_text || ',', field, 1)] AS fields
    FROM stage_csv_lines
    JOIN extracts USING (extract_name)
    WHERE line_no <> 1)
SELECT file_name, line_no, extract_name, line_text, fields,
    CASE
        WHEN NOT regexp_full_match(line_text || ',', '(' || field || ')+') THEN 'quoting'
        WHEN len(fields) <> len(kinds) THEN 'field_count'
        WHEN list_bool_or(list_transform(fields, lambda f, i: f NOTNULL AND NOT CASE kinds[i]
            WHEN 'i' THEN regexp_full_match(f, '-?\d+') AND try_cast(f AS BIGINT) NOTNULL
            WHEN 'd' THEN regexp_full_match(f, '\d{4}-\d\d-\d\d')
                AND f >= '0001' AND try_cast(f AS DATE) NOTNULL
            WHEN 't' THEN regexp_full_match(f, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2})?')
                AND f >= '0001' AND try_cast(f AS TIMESTAMP) NOTNULL
            END)) THEN 'bad_value'
        WHEN list_bool_or(list_transform(fields, lambda f, i: kinds[i] = 's' AND len(f) > 50))
            THEN 'too_long'
    END AS reason
FROM split
