-- Per user (NULL user as one row): counts, first and last order, exact value, fees, grams and mean.
SELECT user_id,
       COUNT(*) AS orders,
       COUNT(ordered_at) AS dated_orders,
       COUNT(DISTINCT order_id) AS distinct_orders,
       MIN(ordered_at) AS first_order_at,
       MAX(ordered_at) AS last_order_at,
       CAST(SUM(amount) FILTER (WHERE ordered_at IS NOT NULL) AS DOUBLE) AS total_amount,
       CAST(SUM(amount * fee_rate) FILTER (WHERE ordered_at IS NOT NULL) AS DOUBLE) AS total_fees,
       CAST(SUM(quantity) FILTER (WHERE ordered_at IS NOT NULL) AS DOUBLE) AS total_grams,
       CAST(SUM(amount) FILTER (WHERE ordered_at IS NOT NULL) AS DOUBLE) / NULLIF(COUNT(ordered_at), 0) AS avg_amount
FROM trades
GROUP BY user_id
