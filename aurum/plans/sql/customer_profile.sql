-- One row per account user: current profile, verification label, order totals, lag and segment labels.
WITH cur AS (
    SELECT * FROM (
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
    SELECT user_id, COUNT(*) AS orders, MIN(ordered_at) AS first_order_at, MAX(ordered_at) AS last_order_at,
           SUM(amount) AS amount
    FROM trades WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
),
j AS (
    SELECT c.user_id, c.registered_at, c.signup_channel, c.kyc_level, p.orders, p.first_order_at, p.last_order_at, p.amount,
           epoch_us(p.first_order_at) - epoch_us(c.registered_at) AS lag_us,
           sign(epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(p.last_order_at))
             * ((2 * abs(CAST(epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(p.last_order_at) AS HUGEINT)) + 86400000000) // (2 * 86400000000)) AS recency
    FROM cur c LEFT JOIN per_user p USING (user_id)
)
SELECT user_id, registered_at, signup_channel, kyc_level,
       CASE WHEN kyc_level >= 1 THEN 'Verified' ELSE 'Unverified' END AS verification_group,
       CAST(COALESCE(orders, 0) AS BIGINT) AS orders, first_order_at, last_order_at,
       CAST(ROUND(amount, 2) AS DOUBLE) AS total_amount,
       sign(lag_us) * ((2 * abs(CAST(lag_us AS HUGEINT)) * 10 + 86400000000) // (2 * 86400000000)) / 10.0 AS days_to_first_order,
       CASE WHEN orders IS NULL THEN NULL WHEN orders >= 10 THEN 'Power Trader' WHEN orders >= 4 THEN 'Regular Trader'
            WHEN orders >= 2 THEN 'Occasional Trader' ELSE 'One-Time Buyer' END AS frequency_segment,
       CASE WHEN orders IS NULL THEN NULL WHEN recency <= 30 THEN 'Active (≤30d)' WHEN recency <= 90 THEN 'Warm (31–90d)'
            WHEN recency <= 180 THEN 'At Risk (91–180d)' ELSE 'Churned (>180d)' END AS recency_segment
FROM j
