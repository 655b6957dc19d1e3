-- Prompts for fresh, unblocked thread messages before their thread closes.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
act AS (SELECT * FROM @active_thread_messages@),
fresh AS (SELECT message_id FROM @debounce_messages@ WHERE NOT stale),
blk AS (SELECT message_id FROM @moderation_verdicts@ WHERE status = 'blocked'),
cl AS (SELECT c.channel_id, c.message_id AS close_id, m.ts AS close_ts
       FROM @close_threads@ c JOIN m USING (message_id)),
trig AS (
    SELECT a.message_id AS trigger_id, a.channel_id
    FROM act a LEFT JOIN cl ON cl.channel_id = a.channel_id
    WHERE a.message_id IN (SELECT message_id FROM fresh)
      AND a.message_id NOT IN (SELECT message_id FROM blk)
      AND (cl.close_id IS NULL OR a.ts < cl.close_ts
           OR (a.ts = cl.close_ts AND a.message_id < cl.close_id))
),
hist AS (SELECT * FROM @context_windows@
         WHERE message_id NOT IN (SELECT message_id FROM @deleted_blocked_messages@)),
tr AS (
    SELECT trigger_id,
           string_agg(CASE WHEN text IS NULL THEN "user" || ':' ELSE "user" || ': ' || text END,
                      chr(10) || '<|endoftext|>' ORDER BY pos) AS transcript
    FROM hist GROUP BY trigger_id
)
SELECT t.trigger_id, t.channel_id, 'System: Instructions for Keeper Bot: You are Keeper Bot, the friendly steward of a collectibles community. Answer questions about the collections, the marketplace and the server briefly and kindly.' || chr(10) || '<|endoftext|>' || 'System: Example conversations:' || chr(10) || '<|endoftext|>' || 'System: Current conversation:' || chr(10) || '<|endoftext|>' || coalesce(tr.transcript, '') || chr(10) || '<|endoftext|>' || 'Keeper Bot:' AS prompt
FROM trig t LEFT JOIN tr USING (trigger_id)
