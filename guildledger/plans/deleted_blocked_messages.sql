-- Blocked messages in active bot threads.
SELECT a.message_id, a.channel_id, v.blocked_by
FROM @active_thread_messages@ a JOIN @moderation_verdicts@ v USING (message_id)
WHERE v.status = 'blocked'
