-- Raw order and signup channel texts whose trimmed, lower-cased label is shared with another text.
WITH per_text AS (
    SELECT 'order_channel' AS source, order_channel AS raw_text, COUNT(*) AS rows, COUNT(DISTINCT user_id) AS users
    FROM trades WHERE order_channel IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT 'signup_channel', signup_channel, COUNT(*), COUNT(DISTINCT user_id)
    FROM accounts WHERE signup_channel IS NOT NULL GROUP BY 2
),
labelled AS (
    SELECT *, lower(trim(raw_text, ' ' || chr(9) || chr(10) || chr(13))) AS normalized FROM per_text
),
counted AS (
    SELECT *, COUNT(*) OVER (PARTITION BY source, normalized) AS variants FROM labelled
)
SELECT source, normalized, raw_text, variants, rows, users
FROM counted
WHERE variants > 1
ORDER BY source, normalized, raw_text
