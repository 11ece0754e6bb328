-- Orders, traders and value by ISO weekday (1 = Monday) and hour.
SELECT CAST(isodow(ordered_at) AS INTEGER) AS weekday,
       CAST(hour(ordered_at) AS INTEGER) AS hour,
       COUNT(*) AS orders,
       COUNT(DISTINCT user_id) AS traders,
       CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS gross_revenue
FROM trades
WHERE ordered_at IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
