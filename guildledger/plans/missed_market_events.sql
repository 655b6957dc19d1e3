-- Newest events of their items that arrived behind a newer event of their collection.
WITH e AS (
    SELECT DISTINCT 'Listing' AS feed, seq, token_id, serial_number, txn_time, account_id_seller FROM nft_listings
    UNION ALL
    SELECT DISTINCT 'Sale', seq, token_id, serial_number, txn_time, account_id_seller FROM nft_transactions
),
p AS (
    SELECT *,
           max(txn_time) OVER (PARTITION BY feed, token_id ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS passed_by,
           row_number() OVER (PARTITION BY feed, token_id, serial_number ORDER BY txn_time DESC, seq DESC) AS n
    FROM e WHERE txn_time IS NOT NULL AND token_id IN (SELECT token_id FROM collections)
)
SELECT feed, seq, token_id, serial_number, txn_time, account_id_seller, passed_by
FROM p WHERE n = 1 AND passed_by >= txn_time
