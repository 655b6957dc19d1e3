-- Listing rows that fail validation, as stored, with the first reason that applies.
WITH c AS (
    SELECT *, trim(amount) AS t, coalesce(amount = 'Bulk Listing', false) AS bulk,
           token_id IS NOT NULL AND serial_number IS NOT NULL
               AND account_id_seller IS NOT NULL AS key_ok
    FROM nft_listings
),
v AS (
    SELECT *, bulk OR (coalesce(regexp_matches(t, '^[0-9]+(\.[0-9]+)?$'), false)
                       AND TRY_CAST(t AS DECIMAL(20,8)) IS NOT NULL) AS amount_ok
    FROM c
)
SELECT token_id, serial_number, txn_time, txn_type, account_id_seller, market_name, amount,
       old_amount, seq,
       CASE WHEN NOT key_ok THEN 'missing_key'
            WHEN txn_time IS NULL THEN 'missing_time'
            ELSE 'bad_amount' END AS reason
FROM v
WHERE NOT (key_ok AND txn_time IS NOT NULL AND amount_ok)
