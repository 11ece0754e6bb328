-- Weekly cohorts as rows with retention rates for week offsets 0 to 12 as columns.
WITH dated AS (SELECT * FROM trades WHERE ordered_at IS NOT NULL),
firsts AS (
    SELECT user_id, MIN(ordered_at) AS first_at FROM dated GROUP BY user_id
    HAVING MIN(ordered_at) >= TIMESTAMP '2025-01-01 00:00:00'
),
members AS (SELECT user_id, first_at, strftime(first_at, '%Y-%W') AS cohort_week FROM firsts),
sizes AS (SELECT cohort_week, COUNT(user_id) AS cohort_size FROM members GROUP BY 1),
cells AS (
    SELECT m.cohort_week,
           (epoch_us(d.ordered_at) - epoch_us(m.first_at)) // 604800000000 AS week_offset,
           COUNT(DISTINCT d.user_id) AS retained
    FROM members m JOIN dated d ON d.user_id = m.user_id AND d.ordered_at >= m.first_at
    GROUP BY 1, 2
),
rates AS (
    SELECT c.cohort_week, c.week_offset,
           CASE WHEN s.cohort_size > 0 THEN ((2 * c.retained * 10000 + s.cohort_size) // (2 * s.cohort_size)) / 10000.0 END AS rate
    FROM cells c JOIN sizes s USING (cohort_week)
)
SELECT s.cohort_week, s.cohort_size,
       MAX(rate) FILTER (WHERE week_offset = 0) AS w00, MAX(rate) FILTER (WHERE week_offset = 1) AS w01,
       MAX(rate) FILTER (WHERE week_offset = 2) AS w02, MAX(rate) FILTER (WHERE week_offset = 3) AS w03,
       MAX(rate) FILTER (WHERE week_offset = 4) AS w04, MAX(rate) FILTER (WHERE week_offset = 5) AS w05,
       MAX(rate) FILTER (WHERE week_offset = 6) AS w06, MAX(rate) FILTER (WHERE week_offset = 7) AS w07,
       MAX(rate) FILTER (WHERE week_offset = 8) AS w08, MAX(rate) FILTER (WHERE week_offset = 9) AS w09,
       MAX(rate) FILTER (WHERE week_offset = 10) AS w10, MAX(rate) FILTER (WHERE week_offset = 11) AS w11,
       MAX(rate) FILTER (WHERE week_offset = 12) AS w12
FROM sizes s LEFT JOIN rates r USING (cohort_week)
GROUP BY 1, 2
ORDER BY 1
