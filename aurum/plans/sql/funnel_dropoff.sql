-- Registered, activated and repeat stages per signup channel with users lost and step conversion.
WITH per_user AS (
    SELECT user_id, COUNT(*) AS n FROM trades
    WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
),
g AS (
    SELECT COALESCE(a.signup_channel, 'Unknown') AS channel,
           COUNT(DISTINCT a.user_id) AS s1,
           COUNT(p.user_id) AS s2,
           COUNT(*) FILTER (WHERE p.n >= 2) AS s3
    FROM accounts a LEFT JOIN per_user p USING (user_id)
    WHERE a.registered_at IS NOT NULL
    GROUP BY 1
),
stages AS (
    SELECT channel, 1 AS stage_no, 'registered' AS stage, s1 AS users, NULL AS prev FROM g
    UNION ALL SELECT channel, 2, 'activated', s2, s1 FROM g
    UNION ALL SELECT channel, 3, 'repeat', s3, s2 FROM g
)
SELECT channel, CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(users AS BIGINT) AS users,
       CAST(prev - users AS BIGINT) AS lost,
       CASE WHEN prev > 0 THEN sign(users) * ((2 * abs(users) * 10000 + prev) // (2 * prev)) / 10000.0 END AS step_rate
FROM stages
ORDER BY channel, stage_no
