-- Verified against unverified current accounts, measured on their dated orders.
WITH cur AS (
    SELECT user_id, kyc_level FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY user_id
            ORDER BY source_file DESC, profile_orders DESC NULLS LAST, deposits DESC NULLS LAST,
                     registered_at NULLS FIRST, birthdate NULLS FIRST, gender NULLS FIRST,
                     signup_channel NULLS FIRST, prior_channels NULLS FIRST, account_type NULLS FIRST,
                     kyc_level NULLS FIRST, withdrawals NULLS FIRST, asset_withdrawals NULLS FIRST) AS rn
        FROM accounts
    ) WHERE rn = 1
),
per_user AS (
    SELECT user_id, COUNT(*) AS orders, SUM(amount) AS amount
    FROM trades WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
),
g AS (
    SELECT CASE WHEN c.kyc_level >= 1 THEN 'Verified' ELSE 'Unverified' END AS verification_group,
           COUNT(*) AS users, COUNT(p.user_id) AS traders, COALESCE(SUM(p.orders), 0) AS orders,
           SUM(p.amount) AS amount, SUM(CAST(p.amount * 1000000 AS HUGEINT)) AS micros
    FROM cur c LEFT JOIN per_user p USING (user_id)
    GROUP BY 1
)
SELECT verification_group, users, traders, CAST(orders AS BIGINT) AS orders,
       CAST(ROUND(amount, 2) AS DOUBLE) AS gross_revenue,
       CASE WHEN traders > 0 THEN ((2 * orders * 100 + traders) // (2 * traders)) / 100.0 END AS orders_per_trader,
       CASE WHEN traders > 0 THEN sign(micros) * ((2 * abs(micros) * 100 + traders * 1000000) // (2 * traders * 1000000)) / 100.0 END AS revenue_per_trader
FROM g
ORDER BY verification_group
