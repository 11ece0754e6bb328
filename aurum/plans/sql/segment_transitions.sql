-- Movement of traders between frequency and recency segments from 2025-07-01 to 2026-01-01.
WITH per_user AS (
    SELECT user_id,
           COUNT(*) FILTER (WHERE ordered_at < TIMESTAMP '2025-07-01 00:00:00') AS n1,
           MAX(ordered_at) FILTER (WHERE ordered_at < TIMESTAMP '2025-07-01 00:00:00') AS last1,
           COUNT(*) AS n2, MAX(ordered_at) AS last2
    FROM trades
    WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL AND ordered_at < TIMESTAMP '2026-01-01 00:00:00'
    GROUP BY user_id
),
r AS (
    SELECT *,
           sign(epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(last1))
             * ((2 * abs(CAST(epoch_us(TIMESTAMP '2025-07-01 00:00:00') - epoch_us(last1) AS HUGEINT)) + 86400000000) // (2 * 86400000000)) AS rec1,
           sign(epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(last2))
             * ((2 * abs(CAST(epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(last2) AS HUGEINT)) + 86400000000) // (2 * 86400000000)) AS rec2
    FROM per_user
),
l AS (
    SELECT user_id,
           CASE WHEN n1 = 0 THEN 'None' WHEN n1 >= 10 THEN 'Power Trader' WHEN n1 >= 4 THEN 'Regular Trader'
                WHEN n1 >= 2 THEN 'Occasional Trader' ELSE 'One-Time Buyer' END AS from_frequency,
           CASE WHEN n1 = 0 THEN 'None' WHEN rec1 <= 30 THEN 'Active (≤30d)' WHEN rec1 <= 90 THEN 'Warm (31–90d)'
                WHEN rec1 <= 180 THEN 'At Risk (91–180d)' ELSE 'Churned (>180d)' END AS from_recency,
           CASE WHEN n2 >= 10 THEN 'Power Trader' WHEN n2 >= 4 THEN 'Regular Trader'
                WHEN n2 >= 2 THEN 'Occasional Trader' ELSE 'One-Time Buyer' END AS to_frequency,
           CASE WHEN rec2 <= 30 THEN 'Active (≤30d)' WHEN rec2 <= 90 THEN 'Warm (31–90d)'
                WHEN rec2 <= 180 THEN 'At Risk (91–180d)' ELSE 'Churned (>180d)' END AS to_recency
    FROM r
)
SELECT from_frequency, from_recency, to_frequency, to_recency, COUNT(*) AS users
FROM l GROUP BY 1, 2, 3, 4
ORDER BY users DESC, 1, 2, 3, 4
