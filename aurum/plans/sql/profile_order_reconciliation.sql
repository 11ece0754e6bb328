-- Users whose stored order counter differs from their distinct orders in the order table.
WITH cur AS (
    SELECT user_id, profile_orders FROM (
        SELECT user_id, profile_orders,
               ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY source_file DESC, profile_orders DESC NULLS LAST) AS rn
        FROM accounts
    ) WHERE rn = 1
),
counted AS (SELECT user_id, COUNT(DISTINCT order_id) AS n FROM trades WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT c.user_id, c.profile_orders, COALESCE(n.n, 0) AS counted_orders,
       c.profile_orders - COALESCE(n.n, 0) AS difference
FROM cur c LEFT JOIN counted n USING (user_id)
WHERE c.profile_orders IS NULL OR c.profile_orders <> COALESCE(n.n, 0)
ORDER BY c.user_id
