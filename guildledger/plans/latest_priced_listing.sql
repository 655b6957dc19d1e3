-- Newest non-bulk listing per item; null times oldest, ties by higher seq.
SELECT token_id, serial_number, txn_time, txn_type, account_id_seller, market_name, amount,
       TRY_CAST(trim(amount) AS DECIMAL(20,8)) AS price, seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY token_id, serial_number
                                 ORDER BY txn_time DESC NULLS LAST, seq DESC) AS rn
    FROM nft_listings
    WHERE amount IS DISTINCT FROM 'Bulk Listing'
)
WHERE rn = 1
