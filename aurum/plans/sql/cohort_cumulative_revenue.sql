-- Cumulative value and fees per weekly cohort for every week offset up to the cohort's last.
WITH dated AS (SELECT * FROM trades WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL),
members AS (
    SELECT user_id, MIN(ordered_at) AS first_at, strftime(MIN(ordered_at), '%Y-%W') AS cohort_week
    FROM dated GROUP BY user_id
    HAVING MIN(ordered_at) >= TIMESTAMP '2025-01-01 00:00:00'
),
sizes AS (SELECT cohort_week, COUNT(*) AS cohort_size FROM members GROUP BY 1),
weekly AS (
    SELECT m.cohort_week, (epoch_us(d.ordered_at) - epoch_us(m.first_at)) // 604800000000 AS week_offset,
           SUM(d.amount) AS amount, SUM(d.amount * d.fee_rate) AS fees
    FROM members m JOIN dated d USING (user_id)
    GROUP BY 1, 2
),
grid AS (
    SELECT cohort_week, UNNEST(range(0, MAX(week_offset) + 1)) AS week_offset FROM weekly GROUP BY 1
),
cum AS (
    SELECT g.cohort_week, g.week_offset,
           SUM(COALESCE(w.amount, 0)) OVER win AS cum_amount,
           SUM(COALESCE(w.fees, 0)) OVER win AS cum_fees
    FROM grid g LEFT JOIN weekly w USING (cohort_week, week_offset)
    WINDOW win AS (PARTITION BY g.cohort_week ORDER BY g.week_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT c.cohort_week, CAST(c.week_offset AS BIGINT) AS week_offset, s.cohort_size,
       CAST(ROUND(c.cum_amount, 2) AS DOUBLE) AS cumulative_revenue,
       CAST(ROUND(c.cum_fees, 2) AS DOUBLE) AS cumulative_fees,
       sign(c.cum_amount) * ((2 * abs(CAST(c.cum_amount * 1000000 AS HUGEINT)) * 100 + s.cohort_size * 1000000) // (2 * s.cohort_size * 1000000)) / 100.0 AS revenue_per_user
FROM cum c JOIN sizes s USING (cohort_week)
ORDER BY 1, 2
