-- Roles due to registered users still on the server, from their latest wallet.
WITH w AS (SELECT user_id, arg_max(account_id, seq) AS account_id FROM accounts GROUP BY user_id)
SELECT w.user_id, w.account_id, r.role
FROM w JOIN @determine_roles@ r USING (account_id)
WHERE w.user_id IN (SELECT user_id FROM members)
