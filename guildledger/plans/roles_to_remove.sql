-- Managed roles held by registered members that are no longer due.
WITH w AS (SELECT DISTINCT user_id FROM accounts WHERE user_id IN (SELECT user_id FROM members)),
held AS (SELECT DISTINCT m.user_id, unnest(m.roles) AS role FROM members m JOIN w USING (user_id))
SELECT user_id, role FROM held
WHERE role IN ('Zombie/Spirit', 'Hbarbarian GOD', 'Hbarbarian Chieftain', 'Hbarbarian Berserker',
               'Hbarbarian', 'Gaian Treelord', 'Runekin High Council', 'Soulweaver Seer',
               'Zephyr Ace', 'ArchAngel Guardian')
  AND (user_id, role) NOT IN (SELECT (user_id, role) FROM @member_entitlements@)
