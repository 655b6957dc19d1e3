-- Newest sale per item since each collection's sales cursor, newest first.
WITH ev AS (
    SELECT t.*, coalesce(c.name, '') AS cname,
           row_number() OVER (PARTITION BY t.token_id, t.serial_number
                              ORDER BY t.txn_time DESC, t.seq DESC) AS rn
    FROM nft_transactions t
    JOIN @collection_cursors@ cur USING (token_id)
    JOIN collections c USING (token_id)
    WHERE t.txn_time > cur.sales_after
)
SELECT token_id,
       CAST(row_number() OVER (PARTITION BY token_id ORDER BY txn_time DESC, seq DESC) AS INTEGER)
           AS feed_pos,
       txn_time, account_id_seller, account_id_buyer, serial_number, market_name,
       CAST(ceil(amount) AS BIGINT) AS amount,
       CASE WHEN market_name = 'SentX'
            THEN 'https://market.invalid/' || token_id || '/' || serial_number
            ELSE 'https://market.invalid/' || token_id END AS market_link,
       'https://img.invalid/' || token_id || '/images/' || serial_number || '.webp' AS image_url,
       cname AS name, seq
FROM ev WHERE rn = 1
