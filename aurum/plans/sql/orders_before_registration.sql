-- Users whose first dated order precedes their earliest registration time.
WITH reg AS (
    SELECT user_id, MIN(registered_at) AS registered_at FROM accounts
    WHERE registered_at IS NOT NULL GROUP BY user_id
),
o AS (
    SELECT t.user_id, r.registered_at, MIN(t.ordered_at) AS first_order_at,
           COUNT(DISTINCT CASE WHEN t.ordered_at < r.registered_at THEN t.order_id END) AS orders_before
    FROM trades t JOIN reg r USING (user_id)
    WHERE t.ordered_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT user_id, registered_at, first_order_at, orders_before,
       sign(epoch_us(registered_at) - epoch_us(first_order_at))
         * ((2 * abs(CAST(epoch_us(registered_at) - epoch_us(first_order_at) AS HUGEINT)) * 10 + 86400000000) // (2 * 86400000000)) / 10.0 AS lead_days
FROM o
WHERE first_order_at < registered_at
ORDER BY user_id
