-- Orders, traders, value and fees per fee rate with each rate's share of all fee revenue.
WITH g AS (
    SELECT fee_rate, COUNT(*) AS orders, COUNT(DISTINCT user_id) AS traders,
           SUM(amount) AS gross, SUM(amount * fee_rate) AS fees
    FROM trades WHERE ordered_at IS NOT NULL GROUP BY fee_rate
),
t AS (SELECT *, SUM(fees) OVER () AS total FROM g)
SELECT fee_rate, orders, traders,
       CAST(ROUND(gross, 2) AS DOUBLE) AS gross_revenue,
       CAST(ROUND(fees, 2) AS DOUBLE) AS net_fee_revenue,
       CASE WHEN total <> 0 THEN
           sign(fees) * ((2 * abs(CAST(fees * 100000000000000 AS HUGEINT)) * 10000 + CAST(total * 100000000000000 AS HUGEINT))
                         // (2 * CAST(total * 100000000000000 AS HUGEINT))) / 100.0
       END AS fee_share_pct
FROM t
ORDER BY fee_rate
