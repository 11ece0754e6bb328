-- Row count, missing values and range of the order time and the registration time.
SELECT 'trades' AS table_name, 'ordered_at' AS column_name, COUNT(*) AS row_count,
       COUNT(*) - COUNT(ordered_at) AS missing, MIN(ordered_at) AS earliest, MAX(ordered_at) AS latest
FROM trades
UNION ALL
SELECT 'accounts', 'registered_at', COUNT(*), COUNT(*) - COUNT(registered_at), MIN(registered_at), MAX(registered_at)
FROM accounts
