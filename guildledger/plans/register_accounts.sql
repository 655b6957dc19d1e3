-- Registration requests applied one at a time, in (created_at, interaction_id) order.
WITH RECURSIVE req AS (
    SELECT row_number() OVER (ORDER BY created_at, interaction_id) AS i,
           interaction_id, user_id, user_name, channel_id,
           list_filter(options, lambda o: o.name = 'account_id')[1].value AS account_id
    FROM (SELECT DISTINCT ON (interaction_id) * FROM interactions WHERE command = 'assignrole')
),
stored AS (SELECT account_id, arg_max(name, seq) AS name FROM accounts GROUP BY account_id),
walk(i, interaction_id, user_id, account_id, outcome, accs, names) AS (
    SELECT 0, CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR),
           CAST(NULL AS VARCHAR),
           (SELECT list(account_id) FROM stored), (SELECT list(name) FROM stored)
    UNION ALL
    SELECT i, interaction_id, user_id, account_id, outcome,
           CASE WHEN outcome = 'added' THEN list_append(accs, account_id) ELSE accs END,
           CASE WHEN outcome = 'added' THEN list_append(names, user_name) ELSE names END
    FROM (
        SELECT r.i, r.interaction_id, r.user_id, r.account_id, r.user_name, w.accs, w.names,
               CASE WHEN r.channel_id <> 1119000000000000003 THEN 'wrong_channel'
                    WHEN NOT coalesce(regexp_matches(r.account_id, '^0\.0\.\p{Nd}{5,}'), false)
                        THEN 'invalid'
                    WHEN list_contains(w.accs, r.account_id) THEN 'account_exists'
                    WHEN list_contains(w.names, r.user_name) THEN 'username_exists'
                    ELSE 'added' END AS outcome
        FROM walk w JOIN req r ON r.i = w.i + 1
    )
)
SELECT interaction_id, user_id, account_id, outcome FROM walk WHERE i > 0
