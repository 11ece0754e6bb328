-- Verified against unverified accounts, profile means over accounts joined one-to-many to all orders.
WITH j AS (
    SELECT CASE WHEN a.kyc_level >= 1 THEN 'Verified' ELSE 'Unverified' END AS verification_group,
           a.user_id, t.user_id AS trading_user, a.profile_orders, a.deposits, a.withdrawals
    FROM accounts a
    LEFT JOIN trades t ON t.user_id = a.user_id
),
g AS (
    SELECT verification_group,
           COUNT(DISTINCT user_id) AS total_users,
           COUNT(DISTINCT trading_user) AS trading_users,
           SUM(CAST(profile_orders AS HUGEINT)) AS po_sum, COUNT(profile_orders) AS po_n,
           SUM(CAST(deposits * 1000000 AS HUGEINT)) AS dep_micros, COUNT(deposits) AS dep_n,
           SUM(CAST(withdrawals * 1000000 AS HUGEINT)) AS wd_micros, COUNT(withdrawals) AS wd_n
    FROM j
    GROUP BY 1
)
SELECT verification_group,
       total_users,
       trading_users,
       ((2 * trading_users * 10000 + total_users) // (2 * total_users)) / 10000.0 AS activation_rate,
       CASE WHEN po_n > 0 THEN sign(po_sum) * ((2 * abs(po_sum) * 10 + po_n) // (2 * po_n)) / 10.0 END AS avg_lifetime_orders,
       CASE WHEN dep_n > 0 THEN sign(dep_micros) * ((2 * abs(dep_micros) * 100 + dep_n * 1000000) // (2 * dep_n * 1000000)) / 100.0 END AS avg_total_deposit,
       CASE WHEN wd_n > 0 THEN sign(wd_micros) * ((2 * abs(wd_micros) * 100 + wd_n * 1000000) // (2 * wd_n * 1000000)) / 100.0 END AS avg_total_withdraw
FROM g
ORDER BY avg_total_deposit DESC NULLS LAST, verification_group
