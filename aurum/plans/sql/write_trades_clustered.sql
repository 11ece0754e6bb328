-- Every order row unchanged, plus its order month.
SELECT order_id, user_id, ordered_at, amount, unit_price, quantity, fee_rate, order_channel, source_file,
       strftime(ordered_at, '%Y-%m') AS order_month
FROM trades
