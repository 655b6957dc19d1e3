-- Feed state per configured collection; '' cursors start at 2023-01-01 UTC.
SELECT token_id,
       CAST(coalesce(last_nft_listing_ts, 0) AS BIGINT) AS last_nft_listing_ts,
       CAST(coalesce(last_nft_transaction_ts, 0) AS BIGINT) AS last_nft_transaction_ts,
       coalesce(last_discord_listings_ts, '') AS last_discord_listings_ts,
       coalesce(last_discord_sales_ts, '') AS last_discord_sales_ts,
       CAST(CASE WHEN coalesce(last_discord_listings_ts, '') = '' THEN '2023-01-01 00:00:00'
                 ELSE last_discord_listings_ts END || '+00' AS TIMESTAMPTZ) AS listings_after,
       CAST(CASE WHEN coalesce(last_discord_sales_ts, '') = '' THEN '2023-01-01 00:00:00'
                 ELSE last_discord_sales_ts END || '+00' AS TIMESTAMPTZ) AS sales_after
FROM collections
