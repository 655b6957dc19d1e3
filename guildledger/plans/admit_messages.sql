-- Messages from allowed servers, not direct, not the bot's own.
SELECT DISTINCT message_id, guild_id, channel_id, author_id, ts
FROM chat_messages
WHERE guild_id IN (1018000000000000011, 1018000000000000022)
  AND author_id <> 1100000000000000001
