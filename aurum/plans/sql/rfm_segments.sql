-- Recency x frequency cells of users (NULL user as one) as of 2026-01-01, with means over users.
WITH per_user AS (
    SELECT user_id,
           COUNT(*) AS frequency,
           ROUND(SUM(amount), 2) AS monetary,
           SUM(CAST(amount * 1000000 AS HUGEINT)) AS micros,
           epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(MAX(ordered_at)) AS rec_us,
           epoch_us(MAX(ordered_at)) - epoch_us(MIN(ordered_at)) AS span_us
    FROM trades
    WHERE ordered_at IS NOT NULL
    GROUP BY user_id
),
feat AS (
    SELECT user_id, frequency, monetary,
           sign(micros) * ((2 * abs(micros) * 100 + frequency * 1000000) // (2 * frequency * 1000000)) AS aov_cents,
           sign(rec_us) * ((2 * abs(CAST(rec_us AS HUGEINT)) + 86400000000) // (2 * 86400000000)) AS recency,
           sign(span_us) * ((2 * abs(CAST(span_us AS HUGEINT)) + 86400000000) // (2 * 86400000000)) AS span
    FROM per_user
),
labelled AS (
    SELECT *,
           CASE WHEN frequency >= 10 THEN 'Power Trader'
                WHEN frequency >= 4 THEN 'Regular Trader'
                WHEN frequency >= 2 THEN 'Occasional Trader'
                ELSE 'One-Time Buyer' END AS frequency_segment,
           CASE WHEN recency <= 30 THEN 'Active (≤30d)'
                WHEN recency <= 90 THEN 'Warm (31–90d)'
                WHEN recency <= 180 THEN 'At Risk (91–180d)'
                ELSE 'Churned (>180d)' END AS recency_segment
    FROM feat
),
g AS (
    SELECT frequency_segment, recency_segment,
           COUNT(user_id) AS num_users, COUNT(*) AS n,
           SUM(CAST(frequency AS HUGEINT)) AS f_sum,
           SUM(CAST(monetary * 100 AS HUGEINT)) AS m_cents,
           SUM(aov_cents) AS aov_cents,
           SUM(recency) AS r_sum,
           SUM(span) AS s_sum
    FROM labelled
    GROUP BY 1, 2
)
SELECT frequency_segment,
       recency_segment,
       num_users,
       sign(f_sum) * ((2 * abs(f_sum) * 10 + n) // (2 * n)) / 10.0 AS avg_orders,
       sign(m_cents) * ((2 * abs(m_cents) + n) // (2 * n)) / 100.0 AS avg_lifetime_value,
       sign(aov_cents) * ((2 * abs(aov_cents) + n) // (2 * n)) / 100.0 AS avg_order_value,
       CAST(sign(r_sum) * ((2 * abs(r_sum) + n) // (2 * n)) AS DOUBLE) AS avg_recency_days,
       CAST(sign(s_sum) * ((2 * abs(s_sum) + n) // (2 * n)) AS DOUBLE) AS avg_active_span_days
FROM g
ORDER BY avg_lifetime_value DESC NULLS LAST, frequency_segment, recency_segment
