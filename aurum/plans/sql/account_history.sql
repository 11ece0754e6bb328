-- Versioned account history: consecutive export files with equal chosen rows form one version.
WITH per_file AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY user_id, source_file
            ORDER BY profile_orders DESC NULLS LAST, deposits DESC NULLS LAST,
                     registered_at NULLS FIRST, birthdate NULLS FIRST, gender NULLS FIRST,
                     signup_channel NULLS FIRST, prior_channels NULLS FIRST, account_type NULLS FIRST,
                     kyc_level NULLS FIRST, withdrawals NULLS FIRST, asset_withdrawals NULLS FIRST) AS rn
        FROM accounts
    ) WHERE rn = 1
),
flagged AS (
    SELECT *,
           CASE WHEN LAG(source_file) OVER w IS NULL THEN 1
                WHEN (registered_at, birthdate, gender, signup_channel, prior_channels, account_type, kyc_level,
                      profile_orders, deposits, withdrawals, asset_withdrawals)
                     IS NOT DISTINCT FROM
                     LAG((registered_at, birthdate, gender, signup_channel, prior_channels, account_type, kyc_level,
                          profile_orders, deposits, withdrawals, asset_withdrawals)) OVER w THEN 0
                ELSE 1 END AS changed
    FROM per_file
    WINDOW w AS (PARTITION BY user_id ORDER BY source_file)
),
numbered AS (
    SELECT *, SUM(changed) OVER (PARTITION BY user_id ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
    FROM flagged
),
versions AS (
    SELECT user_id, CAST(version AS INTEGER) AS version, MIN(source_file) AS valid_from_file,
           arg_min(registered_at, source_file) AS registered_at, arg_min(signup_channel, source_file) AS signup_channel,
           arg_min(kyc_level, source_file) AS kyc_level, arg_min(profile_orders, source_file) AS profile_orders,
           arg_min(deposits, source_file) AS deposits, arg_min(withdrawals, source_file) AS withdrawals
    FROM numbered GROUP BY 1, 2
)
SELECT user_id, version, valid_from_file,
       LEAD(valid_from_file) OVER (PARTITION BY user_id ORDER BY version) AS valid_to_file,
       LEAD(valid_from_file) OVER (PARTITION BY user_id ORDER BY version) IS NULL AS is_current,
       registered_at, signup_channel, kyc_level, profile_orders, deposits, withdrawals
FROM versions
ORDER BY user_id, version
