-- Due roles a member does not hold yet.
SELECT e.user_id, e.role
FROM @member_entitlements@ e JOIN members m USING (user_id)
WHERE NOT list_contains(m.roles, e.role)
