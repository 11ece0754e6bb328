-- One account row per user from the latest export file holding it.
SELECT user_id, registered_at, birthdate, gender, signup_channel, prior_channels, account_type,
       kyc_level, profile_orders, deposits, withdrawals, asset_withdrawals, source_file
FROM (
    SELECT *,
           ROW_NUMBER() OVER (
               PARTITION BY user_id
               ORDER BY source_file DESC, profile_orders DESC NULLS LAST, deposits DESC NULLS LAST,
                        registered_at NULLS FIRST, birthdate NULLS FIRST, gender NULLS FIRST,
                        signup_channel NULLS FIRST, prior_channels NULLS FIRST, account_type NULLS FIRST,
                        kyc_level NULLS FIRST, withdrawals NULLS FIRST, asset_withdrawals NULLS FIRST
           ) AS rn
    FROM accounts
)
WHERE rn = 1
