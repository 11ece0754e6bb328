-- Orders with two or more rows: copies, files and distinct value versions.
SELECT order_id,
       COUNT(*) AS copies,
       COUNT(DISTINCT source_file) AS files,
       COUNT(DISTINCT (user_id, ordered_at, amount, unit_price, quantity, fee_rate, order_channel)) AS versions
FROM trades
GROUP BY order_id
HAVING COUNT(*) >= 2
ORDER BY order_id
