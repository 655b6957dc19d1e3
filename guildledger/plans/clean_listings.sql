-- Valid listing events once per seq: keys and time present, amount bulk or a number.
WITH c AS (SELECT *, trim(amount) AS t, coalesce(amount = 'Bulk Listing', false) AS bulk
           FROM nft_listings),
v AS (
    SELECT * FROM c
    WHERE token_id IS NOT NULL AND serial_number IS NOT NULL AND account_id_seller IS NOT NULL
      AND txn_time IS NOT NULL
      AND (bulk OR (coalesce(regexp_matches(t, '^[0-9]+(\.[0-9]+)?$'), false)
                    AND TRY_CAST(t AS DECIMAL(20,8)) IS NOT NULL))
)
SELECT DISTINCT seq, token_id, serial_number, txn_time, txn_type, account_id_seller, market_name,
       bulk AS is_bulk,
       CASE WHEN bulk THEN NULL ELSE TRY_CAST(t AS DECIMAL(20,8)) END AS price, old_amount
FROM v
