-- Kaplan-Meier estimate of the days from registration to the first order, per signup channel.
WITH current_accounts AS (
    SELECT user_id, registered_at, coalesce(signup_channel, 'Unknown') AS channel
    FROM accounts
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY user_id
        ORDER BY source_file DESC, profile_orders DESC NULLS LAST, deposits DESC NULLS LAST,
                 registered_at NULLS FIRST, birthdate NULLS FIRST, gender NULLS FIRST,
                 signup_channel NULLS FIRST, prior_channels NULLS FIRST, account_type NULLS FIRST,
                 kyc_level NULLS FIRST, withdrawals NULLS FIRST, asset_withdrawals NULLS FIRST
    ) = 1
),
first_orders AS (
    SELECT user_id, MIN(ordered_at) AS first_at FROM trades WHERE ordered_at < TIMESTAMP '2026-01-01' GROUP BY user_id
),
waits AS (
    SELECT channel, first_at IS NOT NULL AS activated,
           CAST(greatest(epoch_us(coalesce(first_at, TIMESTAMP '2026-01-01')) - epoch_us(registered_at), 0)
                // 86400000000 AS INTEGER) AS day
    FROM current_accounts LEFT JOIN first_orders USING (user_id)
    WHERE registered_at < TIMESTAMP '2026-01-01'
),
days AS (SELECT channel, day, COUNT(*) AS activated FROM waits WHERE activated GROUP BY ALL),
risks AS (
    SELECT d.channel, d.day, COUNT(*) AS at_risk, ANY_VALUE(d.activated) AS activated
    FROM days d JOIN waits w ON w.channel = d.channel AND w.day >= d.day
    GROUP BY ALL
)
SELECT channel, day, at_risk, activated,
       1 - product(1 - activated / at_risk) OVER (PARTITION BY channel ORDER BY day) AS activated_share
FROM risks
ORDER BY channel, day
