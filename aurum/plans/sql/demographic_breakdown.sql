-- Users, mean stored order count, mean deposit and verified users by gender and signup channel labels.
WITH g AS (
    SELECT COALESCE(gender, 'Unknown') AS gender,
           COALESCE(signup_channel, 'Unknown') AS acquisition_source,
           COUNT(DISTINCT user_id) AS total_users,
           SUM(CAST(profile_orders AS HUGEINT)) AS po_sum,
           COUNT(profile_orders) AS po_n,
           SUM(CAST(deposits * 1000000 AS HUGEINT)) AS dep_micros,
           COUNT(deposits) AS dep_n,
           COUNT(DISTINCT CASE WHEN kyc_level >= 1 THEN user_id END) AS verified_users
    FROM accounts
    GROUP BY 1, 2
)
SELECT gender,
       acquisition_source,
       total_users,
       CASE WHEN po_n > 0 THEN sign(po_sum) * ((2 * abs(po_sum) * 10 + po_n) // (2 * po_n)) / 10.0 END AS avg_orders,
       CASE WHEN dep_n > 0 THEN sign(dep_micros) * ((2 * abs(dep_micros) * 100 + dep_n * 1000000) // (2 * dep_n * 1000000)) / 100.0 END AS avg_deposit,
       verified_users
FROM g
ORDER BY total_users DESC, gender, acquisition_source
