-- Every slash-command call as a typed request with its channel permission.
WITH i AS (SELECT DISTINCT ON (interaction_id) * FROM interactions)
SELECT interaction_id, command, user_id, user_name, channel_id, created_at,
       CASE command
           WHEN 'assignrole' THEN list_filter(options, lambda o: o.name = 'account_id')[1].value
           WHEN 'chat' THEN list_filter(options, lambda o: o.name = 'message')[1].value
           WHEN 'nftslisted' THEN list_filter(options, lambda o: o.name = 'collection')[1].value
       END AS argument,
       CASE WHEN command = 'submitmortal'
            THEN list_filter(options, lambda o: o.name = 'wallet_id')[1].value END AS wallet_id,
       CASE WHEN command = 'submitmortal'
            THEN list_filter(options, lambda o: o.name = 'serial_number')[1].value END AS serial_number,
       CASE command
           WHEN 'assignrole' THEN channel_id = 1119000000000000003
           WHEN 'submitmortal' THEN channel_id = 1119000000000000002
           WHEN 'refreshroles' THEN channel_id = 1119000000000000002
           WHEN 'nftslisted' THEN channel_id = 1119000000000000002
           WHEN 'chat' THEN true
           ELSE false END AS permitted
FROM i
