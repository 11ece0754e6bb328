-- Calendar-month first-order cohorts since 2025-01 by whole calendar months elapsed.
WITH dated AS (SELECT * FROM trades WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL),
members AS (
    SELECT user_id, MIN(ordered_at) AS first_at FROM dated GROUP BY user_id
    HAVING MIN(ordered_at) >= TIMESTAMP '2025-01-01 00:00:00'
),
sizes AS (SELECT strftime(first_at, '%Y-%m') AS cohort_month, COUNT(*) AS cohort_size FROM members GROUP BY 1),
cells AS (
    SELECT strftime(m.first_at, '%Y-%m') AS cohort_month,
           CAST(12 * (year(d.ordered_at) - year(m.first_at)) + month(d.ordered_at) - month(m.first_at) AS INTEGER) AS month_offset,
           COUNT(DISTINCT d.user_id) AS retained_users, COUNT(*) AS total_orders, SUM(d.amount) AS gross
    FROM members m JOIN dated d USING (user_id)
    GROUP BY 1, 2
)
SELECT c.cohort_month, c.month_offset, s.cohort_size, c.retained_users,
       ((2 * c.retained_users * 10000 + s.cohort_size) // (2 * s.cohort_size)) / 10000.0 AS retention_rate,
       c.total_orders, CAST(ROUND(c.gross, 2) AS DOUBLE) AS total_revenue
FROM cells c JOIN sizes s USING (cohort_month)
ORDER BY 1, 2
