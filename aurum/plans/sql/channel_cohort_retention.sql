-- Weekly cohort retention split by each trader's signup channel ('No account' without an account row).
WITH dated AS (SELECT * FROM trades WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL),
cur AS (
    SELECT user_id, signup_channel FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY user_id
            ORDER BY source_file DESC, profile_orders DESC NULLS LAST, deposits DESC NULLS LAST,
                     registered_at NULLS FIRST, birthdate NULLS FIRST, gender NULLS FIRST,
                     signup_channel NULLS FIRST, prior_channels NULLS FIRST, account_type NULLS FIRST,
                     kyc_level NULLS FIRST, withdrawals NULLS FIRST, asset_withdrawals NULLS FIRST) AS rn
        FROM accounts
    ) WHERE rn = 1
),
members AS (
    SELECT f.user_id, f.first_at, strftime(f.first_at, '%Y-%W') AS cohort_week,
           CASE WHEN c.user_id IS NULL THEN 'No account' ELSE COALESCE(c.signup_channel, 'Unknown') END AS channel
    FROM (SELECT user_id, MIN(ordered_at) AS first_at FROM dated GROUP BY user_id
          HAVING MIN(ordered_at) >= TIMESTAMP '2025-01-01 00:00:00') f
    LEFT JOIN cur c USING (user_id)
),
sizes AS (SELECT channel, cohort_week, COUNT(*) AS cohort_size FROM members GROUP BY 1, 2),
cells AS (
    SELECT m.channel, m.cohort_week,
           CAST((epoch_us(d.ordered_at) - epoch_us(m.first_at)) // 604800000000 AS BIGINT) AS week_offset,
           COUNT(DISTINCT d.user_id) AS retained_users, COUNT(*) AS total_orders
    FROM members m JOIN dated d ON d.user_id = m.user_id AND d.ordered_at >= m.first_at
    GROUP BY 1, 2, 3
)
SELECT c.channel, c.cohort_week, c.week_offset, s.cohort_size, c.retained_users,
       ((2 * c.retained_users * 10000 + s.cohort_size) // (2 * s.cohort_size)) / 10000.0 AS retention_rate,
       c.total_orders
FROM cells c JOIN sizes s USING (channel, cohort_week)
ORDER BY 1, 2, 3
