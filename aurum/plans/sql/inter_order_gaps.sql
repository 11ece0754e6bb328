-- Days between consecutive distinct orders of each trader, per frequency segment.
WITH o AS (
    SELECT user_id, order_id, MIN(ordered_at) AS t FROM trades
    WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
),
g AS (
    SELECT user_id, epoch_us(t) - epoch_us(LAG(t) OVER (PARTITION BY user_id ORDER BY t, order_id)) AS gap_us,
           COUNT(*) OVER (PARTITION BY user_id) AS n
    FROM o
)
SELECT CASE WHEN n >= 10 THEN 'Power Trader' WHEN n >= 4 THEN 'Regular Trader' ELSE 'Occasional Trader' END AS frequency_segment,
       COUNT(DISTINCT user_id) AS users,
       COUNT(gap_us) AS gaps,
       sign(SUM(CAST(gap_us AS HUGEINT))) * ((2 * abs(SUM(CAST(gap_us AS HUGEINT))) * 10 + COUNT(gap_us) * 86400000000)
           // (2 * COUNT(gap_us) * 86400000000)) / 10.0 AS avg_gap_days,
       sign(MAX(gap_us)) * ((2 * abs(CAST(MAX(gap_us) AS HUGEINT)) * 10 + 86400000000) // (2 * 86400000000)) / 10.0 AS max_gap_days
FROM g
WHERE n >= 2
GROUP BY 1
ORDER BY 1
