-- History of greeting (1 message) and recap (50 messages) commands, then normalised.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
p AS (SELECT message_id, channel_id,
             row_number() OVER (PARTITION BY channel_id ORDER BY ts, message_id) AS position
      FROM m),
t AS (SELECT r.message_id AS trigger_id, r.command, p.channel_id, p.position,
             CASE WHEN r.command = 'greeting' THEN 1 ELSE 50 END AS n
      FROM @route_commands@ r JOIN p USING (message_id)
      WHERE r.command IN ('greeting', 'recap')
        AND r.message_id IN (SELECT message_id FROM @admit_messages@)),
w AS (SELECT t.trigger_id, t.command, p.position, p.message_id
      FROM t JOIN p ON p.channel_id = t.channel_id
                   AND p.position BETWEEN t.position - t.n + 1 AND t.position)
SELECT trigger_id, command,
       CAST(row_number() OVER (PARTITION BY trigger_id, command ORDER BY position) AS INTEGER)
           AS pos,
       message_id, n."user", n.text
FROM w JOIN @normalize_messages@ n USING (message_id)
