-- Notices in bot threads before any answer: moderated messages, and threads closed as full.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
c AS (SELECT c.channel_id, c.reason, m.ts AS close_ts, m.message_id AS close_id
      FROM @close_threads@ c JOIN m USING (message_id)),
x AS (
    SELECT m.message_id, m.channel_id, m.author_name,
           CASE WHEN m.message_id = c.close_id AND c.reason = 'cap' THEN 'closed'
                WHEN v.status = 'blocked' THEN 'deleted'
                WHEN v.status = 'flagged' THEN 'flagged' END AS kind
    FROM m
    JOIN @active_thread_messages@ a ON a.message_id = m.message_id
    JOIN @moderation_verdicts@ v ON v.message_id = m.message_id
    LEFT JOIN c ON c.channel_id = m.channel_id
    WHERE c.close_id IS NULL OR (m.ts, m.message_id) <= (c.close_ts, c.close_id)
)
SELECT message_id, channel_id, kind,
       CASE kind WHEN 'closed' THEN '**Thread closed** - Context limit reached, closing...'
                 WHEN 'deleted' THEN '❌ **' || author_name || '''s message has been deleted by moderation.**'
                 ELSE '⚠️ **' || author_name || '''s message has been flagged by moderation.**' END AS text
FROM x
WHERE kind IS NOT NULL
