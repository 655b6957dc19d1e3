-- Groups of users that share wallets, directly or through others.
WITH RECURSIVE held AS (
    SELECT DISTINCT user_id, coalesce(nullif(regexp_extract(account_id, '^0\.0\.\p{Nd}+'), ''), account_id) AS wallet
    FROM (SELECT user_id, account_id FROM accounts
          UNION ALL
          SELECT user_id, account_id FROM @register_accounts@ WHERE outcome NOT IN ('wrong_channel', 'invalid'))
),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM held a JOIN held b USING (wallet)),
reach(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
),
grouped AS (SELECT a AS user_id, min(b) AS group_id FROM reach GROUP BY a)
SELECT g.user_id, g.group_id, s.users, s.wallets
FROM grouped g
JOIN (SELECT group_id, count(DISTINCT user_id) AS users, count(DISTINCT wallet) AS wallets
      FROM grouped JOIN held USING (user_id) GROUP BY group_id) s USING (group_id)
