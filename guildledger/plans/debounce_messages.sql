-- Stale when the channel's last message within 3 seconds is another, non-bot message.
WITH m AS (SELECT DISTINCT ON (message_id) * FROM chat_messages),
c AS (
    SELECT a.message_id, a.channel_id, x.message_id AS xid, x.author_id AS xauth,
           row_number() OVER (PARTITION BY a.message_id
                              ORDER BY x.ts DESC, x.message_id DESC) AS rn
    FROM @admit_messages@ a
    JOIN m x ON x.channel_id = a.channel_id
            AND x.ts >= a.ts AND x.ts <= a.ts + INTERVAL 3 SECOND
)
SELECT message_id, channel_id,
       (xid <> message_id AND xauth <> 1100000000000000001) AS stale,
       xid AS last_message_id
FROM c WHERE rn = 1
