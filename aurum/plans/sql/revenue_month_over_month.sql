-- Monthly value beside the previous calendar month's value and the growth percentage.
WITH m AS (
    SELECT strftime(ordered_at, '%Y-%m') AS month, SUM(amount) AS s
    FROM trades WHERE ordered_at IS NOT NULL GROUP BY 1
),
j AS (
    SELECT cur.month, cur.s, prev.s AS p
    FROM m cur LEFT JOIN m prev
      ON prev.month = strftime(CAST(cur.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
)
SELECT month,
       CAST(ROUND(s, 2) AS DOUBLE) AS gross_revenue,
       CAST(ROUND(p, 2) AS DOUBLE) AS prev_gross_revenue,
       CASE WHEN p IS NOT NULL AND p <> 0 THEN
           sign((s - p) * p) * ((2 * abs(CAST((s - p) * 1000000 AS HUGEINT)) * 10000 + abs(CAST(p * 1000000 AS HUGEINT)))
                                // (2 * abs(CAST(p * 1000000 AS HUGEINT)))) / 100.0
       END AS growth_pct
FROM j
ORDER BY month
