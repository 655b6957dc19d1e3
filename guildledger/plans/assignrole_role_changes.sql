-- Roles each accepted registration grants or revokes, against members' roles as given.
WITH a AS (
    SELECT r.interaction_id, r.user_id, r.account_id, m.roles
    FROM @register_accounts@ r JOIN members m USING (user_id)
    WHERE r.outcome = 'added'
),
due AS (SELECT a.*, d.role FROM a JOIN @determine_roles@ d USING (account_id)),
held AS (SELECT DISTINCT interaction_id, user_id, unnest(roles) AS role FROM a)
SELECT interaction_id, user_id, role, 'add' AS action FROM due WHERE NOT list_contains(roles, role)
UNION ALL
SELECT h.interaction_id, h.user_id, h.role, 'remove' AS action FROM held h
WHERE h.role IN ('Zombie/Spirit', 'Hbarbarian GOD', 'Hbarbarian Chieftain',
                 'Hbarbarian Berserker', 'Hbarbarian', 'Gaian Treelord', 'Runekin High Council',
                 'Soulweaver Seer', 'Zephyr Ace', 'ArchAngel Guardian')
  AND (h.interaction_id, h.role) NOT IN (SELECT (interaction_id, role) FROM due)
