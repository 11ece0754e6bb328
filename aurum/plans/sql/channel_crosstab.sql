-- Signup channel of each trader's current account row against the channel of each order.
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
)
SELECT COALESCE(c.signup_channel, 'Unknown') AS signup_channel,
       COALESCE(t.order_channel, 'Unknown') AS order_channel,
       COUNT(DISTINCT t.user_id) AS traders, COUNT(*) AS orders,
       CAST(ROUND(SUM(t.amount), 2) AS DOUBLE) AS gross_revenue
FROM trades t JOIN cur c USING (user_id)
WHERE t.ordered_at IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, orders DESC, 2
