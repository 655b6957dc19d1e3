-- Items held per wallet; listed when any row of the item carries a spender.
SELECT account_id, token_id, serial_number, bool_or(spender IS NOT NULL) AS listed
FROM nft_holdings WHERE account_id IS NOT NULL
GROUP BY ALL
