-- Orders whose value differs from price times grams (rounded to cents) by more than 1 percent.
WITH r AS (
    SELECT order_id, source_file, amount, CAST(ROUND(unit_price * quantity, 2) AS DECIMAL(38,6)) AS expected_amount
    FROM trades
),
m AS (
    SELECT *, abs(amount - expected_amount) AS gap, greatest(abs(amount), abs(expected_amount)) AS scale FROM r
)
SELECT order_id, source_file, amount, expected_amount,
       CAST(gap AS DOUBLE) / CAST(scale AS DOUBLE) AS relative_gap, COUNT(*) AS rows
FROM m
WHERE scale > 0 AND gap > 0.01 * scale
GROUP BY order_id, source_file, amount, expected_amount, gap, scale
ORDER BY order_id, source_file, amount
