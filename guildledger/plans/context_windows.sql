-- Last 200 channel messages up to each answered thread message, then normalised.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
p AS (SELECT message_id, channel_id,
             row_number() OVER (PARTITION BY channel_id ORDER BY ts, message_id) AS position
      FROM m),
t AS (SELECT a.message_id AS trigger_id, p.channel_id, p.position
      FROM @active_thread_messages@ a JOIN p USING (message_id)),
w AS (SELECT t.trigger_id, p.position, p.message_id
      FROM t JOIN p ON p.channel_id = t.channel_id
                   AND p.position BETWEEN t.position - 199 AND t.position)
SELECT trigger_id,
       CAST(row_number() OVER (PARTITION BY trigger_id ORDER BY position) AS INTEGER) AS pos,
       message_id, n."user", n.text
FROM w JOIN @normalize_messages@ n USING (message_id)
