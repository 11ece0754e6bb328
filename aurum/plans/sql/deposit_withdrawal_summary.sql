-- Money in and out by account type and identity-check level over each user's current account row.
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
)
SELECT COALESCE(account_type, 'Unknown') AS account_type, kyc_level, COUNT(*) AS users,
       CAST(ROUND(SUM(deposits), 2) AS DOUBLE) AS total_deposits,
       CAST(ROUND(SUM(withdrawals), 2) AS DOUBLE) AS total_withdrawals,
       CAST(ROUND(SUM(asset_withdrawals), 2) AS DOUBLE) AS total_asset_withdrawals,
       CAST(ROUND(COALESCE(SUM(deposits), 0) - COALESCE(SUM(withdrawals), 0), 2) AS DOUBLE) AS net_deposits,
       CASE WHEN COUNT(deposits) > 0 THEN
           sign(SUM(deposits)) * ((2 * abs(SUM(CAST(deposits * 1000000 AS HUGEINT))) * 100 + COUNT(deposits) * 1000000)
                                  // (2 * COUNT(deposits) * 1000000)) / 100.0
       END AS avg_deposit
FROM cur
GROUP BY 1, 2
ORDER BY 1, 2 NULLS FIRST
