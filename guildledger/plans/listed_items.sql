-- Ledger rows that carry a spender and an owner, once each.
SELECT token_id, serial_number, account_id, spender, max(modified_at) AS modified_at
FROM nft_holdings
WHERE spender IS NOT NULL AND account_id IS NOT NULL
GROUP BY ALL
