-- The ten highest-value traders per month.
SELECT month, CAST(trader_rank AS INTEGER) AS trader_rank, user_id,
       CAST(ROUND(gross, 2) AS DOUBLE) AS gross_revenue, orders
FROM (
    SELECT month, user_id, gross, orders,
           ROW_NUMBER() OVER (PARTITION BY month ORDER BY gross DESC, user_id) AS trader_rank
    FROM (
        SELECT strftime(ordered_at, '%Y-%m') AS month, user_id, SUM(amount) AS gross, COUNT(*) AS orders
        FROM trades
        WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL
        GROUP BY 1, 2
    )
)
WHERE trader_rank <= 10
ORDER BY month, trader_rank
