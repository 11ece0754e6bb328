-- Traded value by the channels that users met before and at registration.
WITH current_accounts AS (
    SELECT user_id, prior_channels, signup_channel
    FROM accounts
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY user_id
        ORDER BY source_file DESC, profile_orders DESC NULLS LAST, deposits DESC NULLS LAST,
                 registered_at NULLS FIRST, birthdate NULLS FIRST, gender NULLS FIRST,
                 signup_channel NULLS FIRST, prior_channels NULLS FIRST, account_type NULLS FIRST,
                 kyc_level NULLS FIRST, withdrawals NULLS FIRST, asset_withdrawals NULLS FIRST
    ) = 1
),
entries AS (
    SELECT user_id,
           list_filter(
               list_transform(
                   string_split(coalesce(prior_channels, ''), ',') || [coalesce(signup_channel, '')],
                   lambda x: lower(trim(x, chr(32) || chr(9) || chr(10) || chr(13)))
               ),
               lambda x: x NOT IN ('', 'unknown')
           ) AS path
    FROM current_accounts
),
paths AS (SELECT user_id, CASE WHEN len(path) = 0 THEN ['unknown'] ELSE path END AS path FROM entries),
spent AS (
    SELECT user_id, SUM(amount) AS revenue, SUM(amount * fee_rate) AS fees
    FROM trades WHERE ordered_at IS NOT NULL GROUP BY user_id
),
channels AS (
    SELECT user_id, path, unnest(list_distinct(path)) AS channel FROM paths
),
shares AS (
    SELECT channel, path, revenue, fees, len(list_filter(path, lambda x: x = channel)) / len(path) AS share
    FROM channels LEFT JOIN spent USING (user_id)
)
SELECT channel, COUNT(*) AS users, COUNT(revenue) AS traders,
       coalesce(CAST(SUM(revenue) FILTER (WHERE path[1] = channel) AS DOUBLE), 0) AS first_touch_revenue,
       coalesce(CAST(SUM(revenue) FILTER (WHERE path[-1] = channel) AS DOUBLE), 0) AS last_touch_revenue,
       coalesce(SUM(revenue * share), 0) AS linear_revenue,
       coalesce(SUM(fees * share), 0) AS linear_fees
FROM shares
GROUP BY channel
ORDER BY linear_revenue DESC, channel
