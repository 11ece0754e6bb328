-- Rows per export file in each table, plus a total row per table.
SELECT 'trades' AS table_name, source_file, COUNT(*) AS row_count,
       CASE WHEN source_file IS NULL THEN COUNT(DISTINCT source_file) ELSE 1 END AS file_count,
       9 AS column_count
FROM trades GROUP BY ROLLUP (source_file)
UNION ALL
SELECT 'accounts', source_file, COUNT(*),
       CASE WHEN source_file IS NULL THEN COUNT(DISTINCT source_file) ELSE 1 END,
       13
FROM accounts GROUP BY ROLLUP (source_file)
