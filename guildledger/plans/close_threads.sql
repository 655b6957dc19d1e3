-- First message that pushes a bot thread over 200 messages or gets a too-long reply.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
act AS (SELECT * FROM @active_thread_messages@),
p AS (SELECT message_id,
             row_number() OVER (PARTITION BY channel_id ORDER BY ts, message_id) AS position
      FROM m WHERE channel_id IN (SELECT channel_id FROM act)),
cand AS (
    SELECT a.channel_id, a.ts, a.message_id, 0 AS rk, 'cap' AS reason
    FROM act a JOIN p USING (message_id) WHERE p.position > 200
    UNION ALL
    SELECT a.channel_id, a.ts, a.message_id, 1, 'too_long'
    FROM act a
    WHERE a.message_id IN (SELECT message_id FROM completions
                           WHERE error_type = 'invalid_request'
                             AND contains(error_message, 'maximum context length'))
)
SELECT channel_id, message_id, reason, '💬❌' AS new_name
FROM (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY ts, message_id, rk) AS rn
      FROM cand)
WHERE rn = 1
