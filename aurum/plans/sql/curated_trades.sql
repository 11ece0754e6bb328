-- The latest copy of each order, repaired where two of its three measures allow, with reasons for distrust.
WITH latest AS (
    SELECT * FROM trades
    QUALIFY ROW_NUMBER() OVER (
        PARTITION BY order_id
        ORDER BY source_file DESC, ordered_at DESC NULLS LAST, amount DESC, unit_price DESC,
                 quantity DESC, fee_rate DESC, order_channel DESC NULLS LAST, user_id DESC NULLS LAST
    ) = 1
),
valued AS (
    SELECT *, ROUND(unit_price * quantity, 2) AS value,
           CAST(amount = 0 AS INT) + CAST(unit_price = 0 AS INT) + CAST(quantity = 0 AS INT) = 1 AS one_lost
    FROM latest
),
fixed AS (
    SELECT * REPLACE (
        CAST(CASE WHEN one_lost AND amount = 0 THEN value
                  WHEN least(amount, unit_price, quantity) > 0 AND abs(1000 * amount - value) * 100 <= value
                  THEN 1000 * amount ELSE amount END AS DECIMAL(24,6)) AS amount,
        CAST(CASE WHEN one_lost AND unit_price = 0 THEN ROUND(amount / quantity, 4) ELSE unit_price END
             AS DECIMAL(24,6)) AS unit_price,
        CAST(CASE WHEN one_lost AND quantity = 0 THEN ROUND(amount / unit_price, 4) ELSE quantity END
             AS DECIMAL(24,6)) AS quantity
    )
    FROM valued
),
checked AS (
    SELECT f.*, ROUND(f.unit_price * f.quantity, 2) AS new_value,
           f.amount <> l.amount OR f.unit_price <> l.unit_price OR f.quantity <> l.quantity AS repaired
    FROM fixed f JOIN latest l ON f.order_id = l.order_id
)
SELECT order_id, user_id, ordered_at, amount, unit_price, quantity, fee_rate, order_channel, source_file, repaired,
       list_filter([
           CASE WHEN ordered_at IS NULL THEN 'no_time' END,
           CASE WHEN user_id IS NULL THEN 'no_user' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = c.user_id) THEN 'no_account' END,
           CASE WHEN least(amount, unit_price, quantity) <= 0
                  OR abs(amount - new_value) * 100 > greatest(amount, new_value) THEN 'bad_value' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM checked c
