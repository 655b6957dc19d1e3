-- Text commands each message triggers.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages WHERE content IS NOT NULL)
SELECT message_id, 'gif' AS command, channel_id,
       CASE WHEN substr(content, 6) = '' THEN 'WWF Wrestling' ELSE substr(content, 6) END AS argument,
       true AS allowed
FROM m WHERE starts_with(content, '!gif')
UNION ALL
SELECT message_id, 'cfplist', channel_id, NULL, channel_id = 1119000000000000002
FROM m WHERE starts_with(lower(content), '!cfplist')
UNION ALL
SELECT message_id, 'adlist', channel_id, NULL, channel_id = 1119000000000000002
FROM m WHERE starts_with(lower(content), '!adlist')
UNION ALL
SELECT message_id, 'greeting', channel_id, NULL, true
FROM m WHERE starts_with(lower(content), '!gm') OR contains(lower(content), 'bteam')
UNION ALL
SELECT message_id, 'recap', channel_id, NULL, true
FROM m WHERE starts_with(content, '!recap')
