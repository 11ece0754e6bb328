-- Registration to first order, repeat order and verification per signup channel.
WITH per_user AS (
    SELECT user_id, MIN(ordered_at) AS first_at, COUNT(*) AS n
    FROM trades
    WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL
    GROUP BY user_id
),
rows AS (
    SELECT COALESCE(a.signup_channel, 'Unknown') AS channel,
           a.user_id,
           CASE WHEN p.first_at IS NOT NULL THEN 1 ELSE 0 END AS activated,
           CASE WHEN COALESCE(p.n, 0) >= 2 THEN 1 ELSE 0 END AS repeated,
           CASE WHEN a.kyc_level >= 1 THEN 1 ELSE 0 END AS verified,
           epoch_us(p.first_at) - epoch_us(a.registered_at) AS lag_us
    FROM accounts a
    LEFT JOIN per_user p ON p.user_id = a.user_id
    WHERE a.registered_at IS NOT NULL
),
lagged AS (
    SELECT *,
           sign(lag_us) * ((2 * abs(CAST(lag_us AS HUGEINT)) * 10 + 86400000000) // (2 * 86400000000)) AS lag_tenths
    FROM rows
),
g AS (
    SELECT channel,
           COUNT(DISTINCT user_id) AS registered_users,
           SUM(activated) AS activated_users,
           SUM(repeated) AS repeat_buyers,
           SUM(verified) AS verified_users,
           SUM(lag_tenths) AS lag_sum
    FROM lagged
    GROUP BY channel
)
SELECT channel,
       registered_users,
       CAST(activated_users AS BIGINT) AS activated_users,
       ((2 * activated_users * 10000 + registered_users) // (2 * registered_users)) / 10000.0 AS activation_rate,
       CAST(repeat_buyers AS BIGINT) AS repeat_buyers,
       CASE WHEN activated_users > 0 THEN ((2 * repeat_buyers * 10000 + activated_users) // (2 * activated_users)) / 10000.0 END AS repeat_rate,
       CAST(verified_users AS BIGINT) AS verified_users,
       ((2 * verified_users * 10000 + registered_users) // (2 * registered_users)) / 10000.0 AS verification_rate,
       CASE WHEN activated_users > 0 THEN
           sign(lag_sum) * ((2 * abs(lag_sum) + activated_users) // (2 * activated_users)) / 10.0
       END AS avg_days_to_first_order
FROM g
ORDER BY registered_users DESC, channel
