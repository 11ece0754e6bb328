-- Users in five equal tiers by lifetime value (ties by user id, NULL user first) with revenue share.
WITH per_user AS (
    SELECT user_id,
           COUNT(*) AS orders,
           SUM(amount) AS total,
           ROUND(SUM(amount), 2) AS total_r2,
           SUM(CAST(amount * 1000000 AS HUGEINT)) AS micros
    FROM trades
    WHERE ordered_at IS NOT NULL
    GROUP BY user_id
),
tiled AS (
    SELECT *,
           NTILE(5) OVER (ORDER BY total DESC, user_id ASC NULLS FIRST) AS tile,
           sign(micros) * ((2 * abs(micros) * 100 + orders * 1000000) // (2 * orders * 1000000)) AS mean_cents
    FROM per_user
),
tiers AS (
    SELECT tile,
           COUNT(user_id) AS num_users,
           SUM(orders) AS total_orders,
           SUM(total_r2) AS tier_total,
           SUM(mean_cents) AS mean_cents_sum,
           COUNT(*) AS members
    FROM tiled
    GROUP BY tile
),
shared AS (
    SELECT *, SUM(tier_total) OVER () AS grand FROM tiers
)
SELECT (['Top 20%', 'Upper-Mid 20–40%', 'Mid 40–60%', 'Lower-Mid 60–80%', 'Bottom 20%'])[tile] AS user_tier,
       num_users,
       CAST(total_orders AS BIGINT) AS total_orders,
       CAST(tier_total AS DOUBLE) AS total_revenue,
       CASE WHEN grand <> 0 THEN
           sign(tier_total) * ((2 * abs(CAST(tier_total * 100 AS HUGEINT)) * 10000 + CAST(grand * 100 AS HUGEINT)) // (2 * CAST(grand * 100 AS HUGEINT))) / 100.0
       END AS revenue_share_pct,
       sign(mean_cents_sum) * ((2 * abs(mean_cents_sum) + members) // (2 * members)) / 100.0 AS avg_order_value
FROM shared
ORDER BY tile
