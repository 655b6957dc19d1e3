-- The registry after all requests: stored rows plus added requests.
WITH s AS (
    SELECT account_id, arg_max(name, seq) AS name, arg_max(user_id, seq) AS user_id,
           arg_max(registered_at, seq) AS registered_at
    FROM accounts GROUP BY account_id
),
a AS (
    SELECT r.account_id, i.user_name AS name, i.user_id, i.created_at AS registered_at
    FROM @register_accounts@ r
    JOIN (SELECT DISTINCT ON (interaction_id) * FROM interactions) i USING (interaction_id)
    WHERE r.outcome = 'added'
)
SELECT account_id, name, user_id, registered_at, 'stored' AS source FROM s
UNION ALL
SELECT account_id, name, user_id, registered_at, 'added' AS source FROM a
