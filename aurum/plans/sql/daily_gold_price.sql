-- Daily open, high, low, close and volume-weighted price per gram over valid prices and grams.
WITH rows AS (
    SELECT * FROM trades
    WHERE ordered_at IS NOT NULL AND unit_price > 0 AND quantity > 0
)
SELECT CAST(ordered_at AS DATE) AS day,
       arg_min(unit_price, (ordered_at, order_id, unit_price)) AS open,
       MAX(unit_price) AS high,
       MIN(unit_price) AS low,
       arg_max(unit_price, (ordered_at, order_id, unit_price)) AS close,
       ((2 * SUM(CAST(unit_price * quantity * 1000000000000 AS HUGEINT)) * 10000 + SUM(CAST(quantity * 1000000 AS HUGEINT)) * 1000000)
           // (2 * SUM(CAST(quantity * 1000000 AS HUGEINT)) * 1000000)) / 10000.0 AS vwap,
       CAST(SUM(quantity) AS DECIMAL(38,6)) AS grams,
       COUNT(*) AS orders
FROM rows
GROUP BY 1
ORDER BY 1
