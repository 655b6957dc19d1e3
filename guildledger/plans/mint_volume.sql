-- Total mint spend per collection and minting account; every row counts.
SELECT token_id, account_id_buyer,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,8)) AS total_mint_volume,
       count(*) AS mints
FROM nft_mints
WHERE account_id_buyer IS NOT NULL
GROUP BY ALL
