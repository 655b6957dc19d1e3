-- A greeting prompt per member who joined (default persona and welcome text).
SELECT user_id,
       'System: Instructions for Keeper Bot: You are Keeper Bot, the friendly steward of a collectibles community. Answer questions about the collections, the marketplace and the server briefly and kindly.' || chr(10) || '<|endoftext|>' || 'System: Example conversations:' || chr(10) || '<|endoftext|>' || 'System: Current conversation:' || chr(10) || '<|endoftext|>'
       || '<@' || CAST(user_id AS VARCHAR) || '>: '
       || replace('Welcome to the server, {mention}! Please greet our new member.', '{mention}',
                  '<@' || CAST(user_id AS VARCHAR) || '>')
       || chr(10) || '<|endoftext|>' || 'Keeper Bot:' AS prompt
FROM members WHERE NOT is_bot
