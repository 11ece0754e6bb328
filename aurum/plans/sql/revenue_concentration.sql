-- Per month, the share of value from the top fifth of that month's traders.
WITH per_user AS (
    SELECT strftime(ordered_at, '%Y-%m') AS month, user_id, SUM(amount) AS amount
    FROM trades WHERE ordered_at IS NOT NULL GROUP BY 1, 2
),
totals AS (SELECT month, SUM(amount) AS month_amount, COUNT(user_id) AS traders FROM per_user GROUP BY month),
ranked AS (
    SELECT p.month, p.amount, ROW_NUMBER() OVER (PARTITION BY p.month ORDER BY p.amount DESC, p.user_id) AS rk, t.traders
    FROM per_user p JOIN totals t USING (month)
    WHERE p.user_id IS NOT NULL
),
top AS (SELECT month, SUM(amount) AS top_amount FROM ranked WHERE rk <= CEIL(traders / 5.0) GROUP BY month)
SELECT t.month, t.traders, CAST(CEIL(t.traders / 5.0) AS BIGINT) AS top_traders,
       CASE WHEN t.traders > 0 AND t.month_amount <> 0 THEN
           sign(top.top_amount * t.month_amount) * ((2 * abs(CAST(top.top_amount * 1000000 AS HUGEINT)) * 10000 + abs(CAST(t.month_amount * 1000000 AS HUGEINT)))
               // (2 * abs(CAST(t.month_amount * 1000000 AS HUGEINT)))) / 100.0
       END AS top_share_pct
FROM totals t LEFT JOIN top USING (month)
ORDER BY t.month
