-- Contest entries accepted per name in order while below the requester's limit.
WITH RECURSIVE req AS (
    SELECT i.interaction_id, i.user_name, i.created_at,
           list_filter(i.options, lambda o: o.name = 'wallet_id')[1].value AS wallet_id,
           list_filter(i.options, lambda o: o.name = 'serial_number')[1].value AS serial_number,
           CASE WHEN list_has_any(m.roles, ['Hbarbarian Berserker', 'Hbarbarian Chieftain',
                                            'Hbarbarian GOD']) THEN 2 ELSE 1 END AS entry_limit
    FROM (SELECT DISTINCT ON (interaction_id) * FROM interactions
          WHERE command = 'submitmortal' AND channel_id = 1119000000000000002) i
    LEFT JOIN members m USING (user_id)
),
ord AS (
    SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY created_at, interaction_id) AS k
    FROM req
),
walk(user_name, k, interaction_id, wallet_id, serial_number, entry_limit, accepted, c) AS (
    SELECT user_name, k, interaction_id, wallet_id, serial_number, entry_limit,
           entry_limit > 0, CASE WHEN entry_limit > 0 THEN 1 ELSE 0 END
    FROM ord WHERE k = 1
    UNION ALL
    SELECT o.user_name, o.k, o.interaction_id, o.wallet_id, o.serial_number, o.entry_limit,
           w.c < o.entry_limit, w.c + CASE WHEN w.c < o.entry_limit THEN 1 ELSE 0 END
    FROM walk w JOIN ord o ON o.user_name = w.user_name AND o.k = w.k + 1
)
SELECT interaction_id, user_name, wallet_id, serial_number,
       CAST(entry_limit AS INTEGER) AS entry_limit, accepted
FROM walk
