-- Per known trader: frequency, value, order value, recency and span as of 2026-01-01, with labels.
WITH per_user AS (
    SELECT user_id, COUNT(*) AS frequency, ROUND(SUM(amount), 2) AS monetary,
           SUM(CAST(amount * 1000000 AS HUGEINT)) AS micros,
           epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(MAX(ordered_at)) AS rec_us,
           epoch_us(MAX(ordered_at)) - epoch_us(MIN(ordered_at)) AS span_us
    FROM trades WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
),
f AS (
    SELECT user_id, frequency, monetary,
           sign(micros) * ((2 * abs(micros) * 100 + frequency * 1000000) // (2 * frequency * 1000000)) / 100.0 AS avg_order_value,
           sign(rec_us) * ((2 * abs(CAST(rec_us AS HUGEINT)) + 86400000000) // (2 * 86400000000)) AS recency,
           sign(span_us) * ((2 * abs(CAST(span_us AS HUGEINT)) + 86400000000) // (2 * 86400000000)) AS span
    FROM per_user
)
SELECT user_id, frequency, CAST(monetary AS DOUBLE) AS monetary, avg_order_value,
       CAST(recency AS DOUBLE) AS recency_days, CAST(span AS DOUBLE) AS active_span_days,
       CASE WHEN frequency >= 10 THEN 'Power Trader' WHEN frequency >= 4 THEN 'Regular Trader'
            WHEN frequency >= 2 THEN 'Occasional Trader' ELSE 'One-Time Buyer' END AS frequency_segment,
       CASE WHEN recency <= 30 THEN 'Active (≤30d)' WHEN recency <= 90 THEN 'Warm (31–90d)'
            WHEN recency <= 180 THEN 'At Risk (91–180d)' ELSE 'Churned (>180d)' END AS recency_segment
FROM f
