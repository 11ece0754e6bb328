-- Each month's orders from the files known on the 7th of the next month, and from all files.
WITH files AS (
    SELECT *, list_filter(
        list_transform(regexp_extract_all(source_file, '\d{4}-\d{2}-\d{2}'), lambda x: TRY_CAST(x AS DATE)),
        lambda x: x IS NOT NULL
    )[1] AS file_date
    FROM trades
),
months AS (SELECT DISTINCT date_trunc('month', ordered_at) AS month FROM trades WHERE ordered_at IS NOT NULL),
known AS (
    SELECT month, f.* FROM months JOIN files f ON f.file_date <= month + INTERVAL 1 MONTH + INTERVAL 6 DAY
),
closed AS (
    SELECT month, order_id, amount, ordered_at FROM known
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY month, order_id
        ORDER BY source_file DESC, ordered_at DESC NULLS LAST, amount DESC, unit_price DESC,
                 quantity DESC, fee_rate DESC, order_channel DESC NULLS LAST, user_id DESC NULLS LAST
    ) = 1
),
latest AS (
    SELECT order_id, amount, date_trunc('month', ordered_at) AS month FROM trades
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY order_id
        ORDER BY source_file DESC, ordered_at DESC NULLS LAST, amount DESC, unit_price DESC,
                 quantity DESC, fee_rate DESC, order_channel DESC NULLS LAST, user_id DESC NULLS LAST
    ) = 1
),
orders AS (
    SELECT month, c.amount AS closed, l.amount AS now
    FROM (SELECT * FROM closed WHERE date_trunc('month', ordered_at) = month) c
    FULL JOIN (SELECT * FROM latest WHERE month IS NOT NULL) l USING (month, order_id)
),
sums AS (
    SELECT month, COUNT(closed) AS close_orders, COUNT(now) AS current_orders,
           COUNT(*) FILTER (WHERE closed IS NULL) AS added_orders,
           COUNT(*) FILTER (WHERE now IS NULL) AS removed_orders,
           COUNT(*) FILTER (WHERE closed <> now) AS changed_orders,
           coalesce(SUM(closed), 0) AS closed, coalesce(SUM(now), 0) AS now
    FROM orders GROUP BY month
)
SELECT strftime(month, '%Y-%m') AS month, close_orders, current_orders, added_orders, removed_orders, changed_orders,
       CAST(ROUND(closed, 2) AS DOUBLE) AS close_revenue, CAST(ROUND(now, 2) AS DOUBLE) AS current_revenue,
       CASE WHEN closed <> 0 THEN ROUND(100 * (now - closed) / closed, 2) END AS restated_pct
FROM sums
ORDER BY month
