-- Value and fees by month and order channel.
SELECT strftime(ordered_at, '%Y-%m') AS month,
       COALESCE(order_channel, 'Unknown') AS channel,
       COUNT(DISTINCT user_id) AS unique_traders,
       COUNT(*) AS total_orders,
       CAST(ROUND(SUM(amount), 2) AS DOUBLE) AS gross_revenue,
       CAST(ROUND(SUM(amount * fee_rate), 2) AS DOUBLE) AS net_fee_revenue
FROM trades
WHERE ordered_at IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
