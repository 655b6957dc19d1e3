-- Status and action of every stored model response.
WITH threads AS (
    SELECT DISTINCT channel_id FROM chat_messages
    WHERE thread_name IS NOT NULL OR thread_owner_id IS NOT NULL
),
c AS (
    SELECT c.*, c.channel_id IN (SELECT channel_id FROM threads) AS is_thread,
           coalesce(regexp_replace(reply, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'),
                    '') AS reply_clean,
           coalesce(reply_moderation, []) AS arr
    FROM completions c
),
x AS (
    SELECT *,
           coalesce(list_position(list_transform(arr, lambda e: coalesce(e.score > (CASE e.category
                WHEN 'harassment' THEN 0.9 WHEN 'hate' THEN 0.9 WHEN 'violence' THEN 0.95
                ELSE 1.0 END), false)), true), 0) AS idx
    FROM c
),
y AS (
    SELECT *,
           CASE WHEN idx > 0 THEN arr[idx].category END AS blocked_by,
           list_transform(list_filter(CASE WHEN idx > 0 THEN arr[1:idx - 1] ELSE arr END,
               lambda e: coalesce(e.score > (CASE e.category
                   WHEN 'harassment' THEN 0.5 WHEN 'hate' THEN 0.5 WHEN 'violence' THEN 0.6
                   ELSE 1.0 END), false)), lambda e: e.category) AS flags
    FROM x
),
z AS (
    SELECT *,
           CASE WHEN idx > 0 THEN 'blocked' WHEN len(flags) > 0 THEN 'flagged' ELSE 'ok' END AS v,
           error_type = 'invalid_request'
               AND coalesce(contains(error_message, 'This model''s maximum context length'), false)
               AS too_long
    FROM y
)
SELECT completion_id, message_id,
       CASE WHEN too_long THEN 'TOO_LONG'
            WHEN error_type = 'invalid_request' THEN 'INVALID_REQUEST'
            WHEN error_type IS NOT NULL THEN 'OTHER_ERROR'
            WHEN reply_clean = '' THEN 'OK'
            WHEN v = 'blocked' THEN 'MODERATION_BLOCKED'
            WHEN v = 'flagged' THEN 'MODERATION_FLAGGED'
            ELSE 'OK' END AS status,
       CASE WHEN too_long THEN CASE WHEN is_thread THEN 'close_thread' ELSE 'none' END
            WHEN error_type IS NOT NULL OR reply_clean = '' THEN 'notice'
            WHEN v = 'blocked' THEN 'withhold_and_alert'
            WHEN v = 'flagged' THEN 'send_and_alert'
            ELSE 'send' END AS action,
       reply_clean,
       CASE WHEN error_type IS NULL AND reply_clean <> '' AND v <> 'ok'
            THEN list_transform(CASE WHEN v = 'blocked' THEN list_append(flags, blocked_by)
                                     ELSE flags END, lambda r: 'from_response:' || r)
            ELSE CAST([] AS VARCHAR[]) END AS reasons
FROM z
