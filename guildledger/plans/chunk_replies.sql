-- Sent replies cut into 1500-character pieces.
WITH c AS (SELECT * FROM @classify_completions@
           WHERE action IN ('send', 'send_and_alert') AND length(reply_clean) > 0),
e AS (SELECT completion_id, reply_clean,
             unnest(range(0, CAST(ceil(length(reply_clean) / 1500.0) AS BIGINT))) AS i
      FROM c)
SELECT completion_id, CAST(i + 1 AS INTEGER) AS chunk_no,
       substr(reply_clean, CAST(i * 1500 + 1 AS BIGINT), 1500) AS chunk
FROM e
