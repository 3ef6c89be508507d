WITH s AS (
    SELECT workbook, sheet_name, regexp_replace(sheet_name, '[^\p{L}\p{N}-]', '', 'g') AS safe_name,
        CAST(count(*) FILTER (WHERE row_no >= 1) AS BIGINT) AS data_rows
    FROM sheet_rows GROUP BY workbook, sheet_name
)
SELECT workbook, sheet_name, safe_name,
    CASE WHEN safe_name = '' THEN 'empty'
         WHEN count(*) OVER (PARTITION BY workbook, safe_name) > 1 THEN 'collision' ELSE 'ok' END AS status,
    data_rows
FROM s
