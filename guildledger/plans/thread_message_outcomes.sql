-- What became of each message to answer in a bot thread, and how long the model took.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
c AS (SELECT c.channel_id, c.reason, m.ts AS close_ts, m.message_id AS close_id
      FROM @close_threads@ c JOIN m USING (message_id)),
r AS (SELECT DISTINCT ON (message_id) message_id, completion_id, created_at
      FROM completions ORDER BY message_id, created_at DESC, completion_id DESC),
seen AS (
    SELECT r.message_id, arg_max({'id': x.message_id, 'author': x.author_id}, (x.ts, x.message_id)) AS last
    FROM r JOIN m ON m.message_id = r.message_id JOIN m x ON x.channel_id = m.channel_id AND x.ts <= r.created_at
    GROUP BY r.message_id
),
o AS (
    SELECT a.message_id, a.channel_id, a.ts, r.completion_id, r.created_at,
           CASE WHEN (a.ts, a.message_id) > (c.close_ts, c.close_id)
                     OR (a.message_id = c.close_id AND c.reason = 'cap') THEN 'closed'
                WHEN v.status = 'blocked' THEN 'blocked'
                WHEN d.stale THEN 'stale'
                WHEN r.message_id IS NULL THEN 'unanswered' END AS unsent,
           CASE WHEN s.last.id <> a.message_id AND s.last.author <> 1100000000000000001 THEN 'late'
                ELSE k.status END AS sent
    FROM @active_thread_messages@ a
    JOIN @moderation_verdicts@ v ON v.message_id = a.message_id
    JOIN @debounce_messages@ d ON d.message_id = a.message_id
    LEFT JOIN c ON c.channel_id = a.channel_id
    LEFT JOIN r ON r.message_id = a.message_id
    LEFT JOIN seen s ON s.message_id = a.message_id
    LEFT JOIN @classify_completions@ k ON k.completion_id = r.completion_id
)
SELECT message_id, channel_id, coalesce(unsent, sent) AS outcome,
       CASE WHEN unsent IS NULL THEN completion_id END AS completion_id,
       CASE WHEN unsent IS NULL THEN (epoch_us(created_at) - epoch_us(ts)) / 1e6 END AS wait_seconds
FROM o
