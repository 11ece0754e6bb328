-- Signup-channel mix of each lifetime-value tier of known traders.
WITH per_user AS (
    SELECT user_id, SUM(amount) AS total FROM trades
    WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
),
tiled AS (SELECT *, NTILE(5) OVER (ORDER BY total DESC, user_id) AS tile FROM per_user),
cur AS (
    SELECT user_id, signup_channel FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY user_id
            ORDER BY source_file DESC, profile_orders DESC NULLS LAST, deposits DESC NULLS LAST,
                     registered_at NULLS FIRST, birthdate NULLS FIRST, gender NULLS FIRST,
                     signup_channel NULLS FIRST, prior_channels NULLS FIRST, account_type NULLS FIRST,
                     kyc_level NULLS FIRST, withdrawals NULLS FIRST, asset_withdrawals NULLS FIRST) AS rn
        FROM accounts
    ) WHERE rn = 1
),
cells AS (
    SELECT t.tile,
           CASE WHEN c.user_id IS NULL THEN 'No account' ELSE COALESCE(c.signup_channel, 'Unknown') END AS channel,
           COUNT(*) AS users, SUM(t.total) AS total
    FROM tiled t LEFT JOIN cur c USING (user_id)
    GROUP BY 1, 2
),
shared AS (SELECT *, SUM(users) OVER (PARTITION BY tile) AS tier_users FROM cells)
SELECT (['Top 20%', 'Upper-Mid 20–40%', 'Mid 40–60%', 'Lower-Mid 60–80%', 'Bottom 20%'])[tile] AS user_tier,
       channel, users,
       CAST(ROUND(total, 2) AS DOUBLE) AS total_revenue,
       ((2 * users * 10000 + tier_users) // (2 * tier_users)) / 100.0 AS tier_share_pct
FROM shared
ORDER BY tile, users DESC, channel
