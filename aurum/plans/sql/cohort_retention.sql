-- Weekly first-order cohorts since 2025-01-01 with retention and value by whole weeks elapsed.
WITH dated AS (
    SELECT * FROM trades WHERE ordered_at IS NOT NULL
),
firsts AS (
    SELECT user_id, MIN(ordered_at) AS first_at
    FROM dated
    GROUP BY user_id
    HAVING MIN(ordered_at) >= TIMESTAMP '2025-01-01 00:00:00'
),
members AS (
    SELECT user_id, first_at, strftime(first_at, '%Y-%W') AS cohort_week FROM firsts
),
sizes AS (
    SELECT cohort_week, COUNT(user_id) AS cohort_size FROM members GROUP BY 1
),
cells AS (
    SELECT m.cohort_week,
           CAST((epoch_us(d.ordered_at) - epoch_us(m.first_at)) // 604800000000 AS BIGINT) AS week_offset,
           d.user_id, d.amount, d.quantity, d.fee_rate, d.unit_price, d.order_id
    FROM members m
    LEFT JOIN dated d ON d.user_id = m.user_id AND d.ordered_at >= m.first_at
),
agg AS (
    SELECT cohort_week, week_offset,
           COUNT(DISTINCT user_id) AS retained_users,
           COUNT(order_id) AS total_orders,
           SUM(quantity) AS grams, SUM(amount) AS gross, SUM(amount * fee_rate) AS fees,
           SUM(CAST(unit_price * 1000000 AS HUGEINT)) AS price_micros
    FROM cells
    GROUP BY 1, 2
)
SELECT a.cohort_week,
       s.cohort_size,
       a.week_offset,
       a.retained_users,
       CASE WHEN s.cohort_size > 0 THEN ((2 * a.retained_users * 10000 + s.cohort_size) // (2 * s.cohort_size)) / 10000.0 END AS retention_rate,
       a.total_orders,
       CAST(ROUND(a.grams, 2) AS DOUBLE) AS total_weight_grams,
       CAST(ROUND(a.gross, 2) AS DOUBLE) AS total_revenue,
       CAST(ROUND(a.fees, 2) AS DOUBLE) AS net_fee_revenue,
       CASE WHEN a.total_orders > 0 THEN
           sign(a.price_micros) * ((2 * abs(a.price_micros) * 100 + a.total_orders * 1000000) // (2 * a.total_orders * 1000000)) / 100.0
       END AS avg_gold_price
FROM agg a JOIN sizes s USING (cohort_week)
ORDER BY a.cohort_week NULLS FIRST, a.week_offset NULLS FIRST
