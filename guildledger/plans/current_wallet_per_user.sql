-- Per registered user: latest wallet and name, and distinct wallets and names.
SELECT user_id, arg_max(account_id, seq) AS account_id, arg_max(name, seq) AS name,
       count(DISTINCT account_id) AS wallets, count(DISTINCT name) AS names
FROM accounts GROUP BY user_id
