-- Daily traders, orders, grams, value and fees over dated orders.
SELECT CAST(ordered_at AS DATE) AS day,
       COUNT(DISTINCT user_id) AS active_traders,
       COUNT(*) AS total_orders,
       CAST(ROUND(SUM(quantity), 2) AS DOUBLE) AS total_weight_grams,
       CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS gross_revenue,
       CAST(ROUND(SUM(amount * fee_rate), 2) AS DOUBLE) AS net_fee_revenue
FROM trades
WHERE ordered_at IS NOT NULL
GROUP BY 1
ORDER BY 1
