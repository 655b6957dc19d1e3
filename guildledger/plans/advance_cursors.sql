-- Feed state after one poll: cursors move to the latest posted time.
WITH l AS (SELECT token_id, max(txn_time) AS t FROM @listing_feed@ GROUP BY token_id),
s AS (SELECT token_id, max(txn_time) AS t FROM @sales_feed@ GROUP BY token_id),
fmt AS (
    SELECT c.token_id, c.last_nft_listing_ts, c.last_nft_transaction_ts,
           c.last_discord_listings_ts, c.last_discord_sales_ts,
           l.t AT TIME ZONE 'UTC' AS lt, s.t AT TIME ZONE 'UTC' AS st
    FROM @collection_cursors@ c LEFT JOIN l USING (token_id) LEFT JOIN s USING (token_id)
)
SELECT token_id, last_nft_listing_ts, last_nft_transaction_ts,
       coalesce(CASE WHEN microsecond(lt) % 1000000 = 0 THEN strftime(lt, '%Y-%m-%d %H:%M:%S')
                     ELSE strftime(lt, '%Y-%m-%d %H:%M:%S.%f') END,
                last_discord_listings_ts) AS last_discord_listings_ts,
       coalesce(CASE WHEN microsecond(st) % 1000000 = 0 THEN strftime(st, '%Y-%m-%d %H:%M:%S')
                     ELSE strftime(st, '%Y-%m-%d %H:%M:%S.%f') END,
                last_discord_sales_ts) AS last_discord_sales_ts
FROM fmt
