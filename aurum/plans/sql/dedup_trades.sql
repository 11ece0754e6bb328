-- One row per order: the copy from the greatest export file, then the greatest by value columns.
SELECT order_id, user_id, ordered_at, amount, unit_price, quantity, fee_rate, order_channel, source_file
FROM (
    SELECT *,
           ROW_NUMBER() OVER (
               PARTITION BY order_id
               ORDER BY source_file DESC, ordered_at DESC NULLS LAST, amount DESC, unit_price DESC,
                        quantity DESC, fee_rate DESC, order_channel DESC NULLS LAST, user_id DESC NULLS LAST
           ) AS rn
    FROM trades
)
WHERE rn = 1
