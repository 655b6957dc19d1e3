-- All grants and revocations of a full role refresh.
SELECT user_id, role, 'add' AS action FROM @roles_to_add@
UNION ALL
SELECT user_id, role, 'remove' AS action FROM @roles_to_remove@
