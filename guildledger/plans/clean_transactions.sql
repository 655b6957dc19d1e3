-- Complete sale events once per seq.
SELECT DISTINCT seq, token_id, serial_number, txn_time, account_id_seller, account_id_buyer,
       market_name, amount
FROM nft_transactions
WHERE token_id IS NOT NULL AND serial_number IS NOT NULL AND account_id_seller IS NOT NULL
  AND account_id_buyer IS NOT NULL AND txn_time IS NOT NULL AND amount >= 0
