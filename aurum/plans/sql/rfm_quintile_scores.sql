-- 1-to-5 recency, frequency and monetary scores from equal-sized rank groups (5 is best).
WITH per_user AS (
    SELECT user_id, MAX(ordered_at) AS last_order_at, COUNT(*) AS frequency, SUM(amount) AS monetary
    FROM trades WHERE ordered_at IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
),
s AS (
    SELECT *,
           CAST(6 - NTILE(5) OVER (ORDER BY last_order_at DESC, user_id) AS INTEGER) AS r_score,
           CAST(6 - NTILE(5) OVER (ORDER BY frequency DESC, user_id) AS INTEGER) AS f_score,
           CAST(6 - NTILE(5) OVER (ORDER BY monetary DESC, user_id) AS INTEGER) AS m_score
    FROM per_user
)
SELECT user_id, last_order_at, frequency, CAST(monetary AS DOUBLE) AS monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell
FROM s
