-- Prompts for admitted greeting and recap commands from their short history.
WITH trig AS (
    SELECT r.message_id AS trigger_id, r.command FROM @route_commands@ r
    WHERE r.command IN ('greeting', 'recap')
      AND r.message_id IN (SELECT message_id FROM @admit_messages@)
),
tr AS (
    SELECT trigger_id, command,
           string_agg(CASE WHEN text IS NULL THEN "user" || ':' ELSE "user" || ': ' || text END,
                      chr(10) || '<|endoftext|>' ORDER BY pos) AS transcript
    FROM @command_contexts@ GROUP BY trigger_id, command
)
SELECT trigger_id, command, 'System: Instructions for Keeper Bot: You are Keeper Bot, the friendly steward of a collectibles community. Answer questions about the collections, the marketplace and the server briefly and kindly.' || chr(10) || '<|endoftext|>' || 'System: Example conversations:' || chr(10) || '<|endoftext|>' || 'System: Current conversation:' || chr(10) || '<|endoftext|>' || coalesce(transcript, '') || chr(10) || '<|endoftext|>' || 'Keeper Bot:' AS prompt
FROM trig LEFT JOIN tr USING (trigger_id, command)
