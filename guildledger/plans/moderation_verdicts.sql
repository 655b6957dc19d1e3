-- Walk each message's ordered scores: first score above its block limit blocks;
-- earlier scores above their flag limit are flags; missing limits are 1.0.
WITH m AS (SELECT DISTINCT ON (message_id) message_id, coalesce(moderation, []) AS arr
           FROM chat_messages),
x AS (
    SELECT message_id, arr,
           coalesce(list_position(list_transform(arr, lambda e: coalesce(e.score > (CASE e.category
                WHEN 'harassment' THEN 0.9 WHEN 'hate' THEN 0.9 WHEN 'violence' THEN 0.95
                ELSE 1.0 END), false)), true), 0) AS idx
    FROM m
),
y AS (
    SELECT message_id, idx,
           CASE WHEN idx > 0 THEN arr[idx].category END AS blocked_by,
           list_transform(list_filter(CASE WHEN idx > 0 THEN arr[1:idx - 1] ELSE arr END,
               lambda e: coalesce(e.score > (CASE e.category
                   WHEN 'harassment' THEN 0.5 WHEN 'hate' THEN 0.5 WHEN 'violence' THEN 0.6
                   ELSE 1.0 END), false)), lambda e: e.category) AS flags
    FROM x
)
SELECT message_id,
       CASE WHEN idx > 0 THEN 'blocked' WHEN len(flags) > 0 THEN 'flagged' ELSE 'ok' END AS status,
       blocked_by, flags
FROM y
