-- User ids with two or more account rows.
SELECT user_id,
       COUNT(*) AS copies,
       COUNT(DISTINCT source_file) AS files,
       COUNT(DISTINCT (registered_at, birthdate, gender, signup_channel, prior_channels, account_type,
                       kyc_level, profile_orders, deposits, withdrawals, asset_withdrawals)) AS versions,
       COUNT(DISTINCT (registered_at, birthdate, gender, signup_channel, prior_channels, account_type,
                       kyc_level, profile_orders, deposits, withdrawals, asset_withdrawals)) > 1 AS conflicting,
       MAX(source_file) AS latest_file
FROM accounts
GROUP BY user_id
HAVING COUNT(*) >= 2
ORDER BY user_id
