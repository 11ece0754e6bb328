-- Per export file: users in the file and users whose account became verified in a version starting there.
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
seq AS (
    SELECT user_id, source_file, COALESCE(kyc_level >= 1, false) AS v,
           LAG(COALESCE(kyc_level >= 1, false)) OVER (PARTITION BY user_id ORDER BY source_file) AS pv
    FROM per_file
),
up AS (
    SELECT source_file, COUNT(*) AS n FROM seq WHERE v AND pv = false GROUP BY source_file
),
files AS (SELECT source_file, COUNT(DISTINCT user_id) AS users_in_file FROM accounts GROUP BY source_file)
SELECT f.source_file, f.users_in_file, COALESCE(up.n, 0) AS upgraded_users
FROM files f LEFT JOIN up USING (source_file)
ORDER BY f.source_file
