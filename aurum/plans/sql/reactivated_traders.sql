-- Per month, traders whose order came more than 90 days after their previous earlier order.
WITH slots AS (
    SELECT user_id, ordered_at, COUNT(*) AS rows FROM trades
    WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
),
prev AS (
    SELECT *, LAG(ordered_at) OVER (PARTITION BY user_id ORDER BY ordered_at) AS prev_at FROM slots
)
SELECT strftime(ordered_at, '%Y-%m') AS month, COUNT(DISTINCT user_id) AS reactivated_users,
       CAST(SUM(rows) AS BIGINT) AS reactivation_orders
FROM prev
WHERE epoch_us(ordered_at) - epoch_us(prev_at) > CAST(90 AS BIGINT) * 86400000000
GROUP BY 1
ORDER BY 1
