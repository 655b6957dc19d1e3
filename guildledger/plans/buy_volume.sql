-- Total purchase amount and number of purchases per collection and buyer.
SELECT token_id, account_id_buyer,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,8)) AS total_buy_volume,
       count(DISTINCT seq) AS purchases
FROM (SELECT DISTINCT * FROM nft_transactions)
WHERE account_id_buyer IS NOT NULL
GROUP BY ALL
