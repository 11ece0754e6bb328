-- Per order export file: rows, dated rows, rows ordered more than 28 days before the file's date, largest lag.
WITH r AS (
    SELECT source_file, ordered_at,
           TRY_CAST(NULLIF(regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})', 1), '') AS DATE) AS export_date
    FROM trades
)
SELECT source_file, export_date, COUNT(*) AS rows, COUNT(ordered_at) AS dated_rows,
       COUNT(*) FILTER (WHERE datediff('day', CAST(ordered_at AS DATE), export_date) > 28) AS late_rows,
       CAST(MAX(datediff('day', CAST(ordered_at AS DATE), export_date)) AS INTEGER) AS max_lag_days
FROM r
GROUP BY 1, 2
ORDER BY 1
