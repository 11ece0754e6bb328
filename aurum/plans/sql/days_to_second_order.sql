-- Per signup channel of the current account row: traders, repeat traders and days to the second order.
WITH cur AS (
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
o AS (
    SELECT user_id, order_id, MIN(ordered_at) AS t FROM trades
    WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
),
seq AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY t, order_id) AS k FROM o),
per_user AS (
    SELECT user_id,
           epoch_us(MAX(t) FILTER (WHERE k = 2)) - epoch_us(MAX(t) FILTER (WHERE k = 1)) AS gap_us
    FROM seq GROUP BY user_id
)
SELECT COALESCE(c.signup_channel, 'Unknown') AS channel,
       COUNT(*) AS traders,
       COUNT(p.gap_us) AS repeat_traders,
       CASE WHEN COUNT(p.gap_us) > 0 THEN
           sign(SUM(CAST(p.gap_us AS HUGEINT))) * ((2 * abs(SUM(CAST(p.gap_us AS HUGEINT))) * 10 + COUNT(p.gap_us) * 86400000000)
               // (2 * COUNT(p.gap_us) * 86400000000)) / 10.0
       END AS avg_days_to_second,
       COUNT(*) FILTER (WHERE p.gap_us <= CAST(30 AS BIGINT) * 86400000000) AS within_30d
FROM cur c JOIN per_user p USING (user_id)
GROUP BY 1
ORDER BY traders DESC, channel
