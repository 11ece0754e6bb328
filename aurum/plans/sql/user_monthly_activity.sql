-- Per known user and month: orders, exact value, fees, grams and whether it is the first month.
WITH um AS (
    SELECT user_id, strftime(ordered_at, '%Y-%m') AS month,
           COUNT(*) AS orders, SUM(amount) AS amount, SUM(amount * fee_rate) AS fees, SUM(quantity) AS grams
    FROM trades
    WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT user_id, month, orders,
       CAST(amount AS DOUBLE) AS amount, CAST(fees AS DOUBLE) AS fees, CAST(grams AS DOUBLE) AS grams,
       month = MIN(month) OVER (PARTITION BY user_id) AS is_first_month
FROM um
