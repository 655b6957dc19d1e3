-- Admitted messages in open threads the bot started.
SELECT DISTINCT message_id, channel_id, author_id, ts
FROM chat_messages
WHERE guild_id IN (1018000000000000011, 1018000000000000022)
  AND author_id <> 1100000000000000001
  AND thread_owner_id = 1100000000000000001
  AND thread_archived = false AND thread_locked = false
  AND starts_with(thread_name, '💬✅')
