-- Newest listing per item since each collection's listings cursor, by serial.
WITH ev AS (
    SELECT l.*, coalesce(c.name, '') AS cname,
           row_number() OVER (PARTITION BY l.token_id, l.serial_number
                              ORDER BY l.txn_time DESC, l.seq DESC) AS rn
    FROM nft_listings l
    JOIN @collection_cursors@ cur USING (token_id)
    JOIN collections c USING (token_id)
    WHERE l.txn_time > cur.listings_after
)
SELECT token_id,
       CAST(row_number() OVER (PARTITION BY token_id ORDER BY serial_number) AS INTEGER) AS feed_pos,
       txn_time, txn_type, account_id_seller, serial_number, market_name, amount, old_amount,
       CASE WHEN market_name = 'SentX'
            THEN 'https://market.invalid/' || token_id || '/' || serial_number
            ELSE 'https://market.invalid/' || token_id END AS market_link,
       'https://img.invalid/' || token_id || '/images/' || serial_number || '.webp' AS image_url,
       cname AS name, seq
FROM ev WHERE rn = 1
