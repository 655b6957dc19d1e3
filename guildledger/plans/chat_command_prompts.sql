-- A prompt per chat slash command with a non-empty message (default persona).
WITH i AS (
    SELECT DISTINCT ON (interaction_id) interaction_id, user_id, user_name,
           list_filter(options, lambda o: o.name = 'message')[1].value AS msg
    FROM interactions WHERE command = 'chat'
)
SELECT interaction_id, user_id,
       'System: Instructions for Keeper Bot: You are Keeper Bot, the friendly steward of a collectibles community. Answer questions about the collections, the marketplace and the server briefly and kindly.' || chr(10) || '<|endoftext|>' || 'System: Example conversations:' || chr(10) || '<|endoftext|>' || 'System: Current conversation:' || chr(10) || '<|endoftext|>' || user_name || ': ' || msg || chr(10) || '<|endoftext|>' || 'Keeper Bot:' AS prompt
FROM i WHERE coalesce(msg, '') <> ''
