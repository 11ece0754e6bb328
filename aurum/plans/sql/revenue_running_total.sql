-- Cumulative value, fees and distinct traders up to each month.
WITH m AS (
    SELECT strftime(ordered_at, '%Y-%m') AS month, SUM(amount) AS amount, SUM(amount * fee_rate) AS fees
    FROM trades WHERE ordered_at IS NOT NULL GROUP BY 1
),
firsts AS (
    SELECT strftime(MIN(ordered_at), '%Y-%m') AS month, user_id
    FROM trades WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
),
new_users AS (
    SELECT month, COUNT(*) AS n FROM firsts GROUP BY month
)
SELECT m.month,
       CAST(ROUND(m.amount, 2) AS DOUBLE) AS gross_revenue,
       CAST(ROUND(SUM(m.amount) OVER w, 2) AS DOUBLE) AS cumulative_gross,
       CAST(ROUND(SUM(m.fees) OVER w, 2) AS DOUBLE) AS cumulative_fees,
       CAST(SUM(COALESCE(n.n, 0)) OVER w AS BIGINT) AS cumulative_traders
FROM m LEFT JOIN new_users n USING (month)
WINDOW w AS (ORDER BY m.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY m.month
