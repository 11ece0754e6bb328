-- Orders whose user is missing or has no account row.
SELECT order_id, user_id,
       CASE WHEN user_id IS NULL THEN 'no_user' ELSE 'no_account' END AS reason,
       COUNT(*) AS rows
FROM trades t
WHERE user_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = t.user_id)
GROUP BY 1, 2, 3
ORDER BY order_id, user_id NULLS FIRST
