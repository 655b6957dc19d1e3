-- Alerts for flagged or blocked admitted messages of routed servers.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages)
SELECT a.message_id, CAST(1119000000000000005 AS BIGINT) AS alert_channel_id, v.status,
       a.author_id,
       CASE WHEN v.status = 'blocked' THEN substr(m.content, 1, 500)
            ELSE substr(m.content, 1, 100) END AS excerpt,
       CASE WHEN v.status = 'blocked' THEN NULL
            ELSE 'https://chat.invalid/channels/' || a.guild_id || '/' || a.channel_id || '/'
                 || a.message_id END AS message_url,
       CASE WHEN v.status = 'blocked' THEN list_append(v.flags, v.blocked_by)
            ELSE v.flags END AS reasons
FROM @admit_messages@ a
JOIN m USING (message_id)
JOIN @moderation_verdicts@ v USING (message_id)
WHERE v.status <> 'ok' AND a.guild_id = 1018000000000000011
