-- Listing and sale events strictly after their collection's cursor, once per seq.
SELECT DISTINCT 'Listing' AS feed, l.seq, l.token_id, l.serial_number, l.txn_time,
       l.account_id_seller
FROM nft_listings l JOIN @collection_cursors@ c USING (token_id)
WHERE l.txn_time > c.listings_after
UNION ALL
SELECT DISTINCT 'Sale' AS feed, t.seq, t.token_id, t.serial_number, t.txn_time,
       t.account_id_seller
FROM nft_transactions t JOIN @collection_cursors@ c USING (token_id)
WHERE t.txn_time > c.sales_after
