-- For each trading day: distinct traders that day and in the trailing 30 days, and orders in those 30 days.
WITH days AS (SELECT DISTINCT CAST(ordered_at AS DATE) AS day FROM trades WHERE ordered_at IS NOT NULL),
rows AS (SELECT CAST(ordered_at AS DATE) AS day, user_id FROM trades WHERE ordered_at IS NOT NULL)
SELECT d.day,
       COUNT(DISTINCT r.user_id) FILTER (WHERE r.day = d.day) AS daily_traders,
       COUNT(DISTINCT r.user_id) AS active_30d,
       COUNT(*) AS orders_30d
FROM days d JOIN rows r ON r.day BETWEEN d.day - INTERVAL 29 DAY AND d.day
GROUP BY d.day
ORDER BY d.day
