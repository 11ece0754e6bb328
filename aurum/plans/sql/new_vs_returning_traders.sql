-- Per month: first-time against returning traders and each group's value.
WITH um AS (
    SELECT user_id, strftime(ordered_at, '%Y-%m') AS month, SUM(amount) AS amount
    FROM trades
    WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL
    GROUP BY 1, 2
),
flagged AS (
    SELECT *, month = MIN(month) OVER (PARTITION BY user_id) AS is_new FROM um
)
SELECT month,
       COUNT(*) AS traders,
       COUNT(*) FILTER (WHERE is_new) AS new_traders,
       COUNT(*) FILTER (WHERE NOT is_new) AS returning_traders,
       CAST(ROUND(COALESCE(SUM(amount) FILTER (WHERE is_new), 0), 2) AS DOUBLE) AS new_revenue,
       CAST(ROUND(COALESCE(SUM(amount) FILTER (WHERE NOT is_new), 0), 2) AS DOUBLE) AS returning_revenue
FROM flagged
GROUP BY month
ORDER BY month
