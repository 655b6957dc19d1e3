-- Sale rows that fail validation, as stored, with the first reason that applies.
WITH c AS (
    SELECT *, token_id IS NOT NULL AND serial_number IS NOT NULL AND account_id_seller IS NOT NULL
                  AND account_id_buyer IS NOT NULL AS key_ok,
           coalesce(amount >= 0, false) AS amount_ok
    FROM nft_transactions
)
SELECT token_id, serial_number, txn_time, account_id_seller, account_id_buyer, market_name, amount,
       seq,
       CASE WHEN NOT key_ok THEN 'missing_key'
            WHEN txn_time IS NULL THEN 'missing_time'
            ELSE 'bad_amount' END AS reason
FROM c
WHERE NOT (key_ok AND txn_time IS NOT NULL AND amount_ok)
