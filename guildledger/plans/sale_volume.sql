-- Total sale amount and number of sales per collection and seller.
SELECT token_id, account_id_seller,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,8)) AS total_sale_volume,
       count(DISTINCT seq) AS sales
FROM (SELECT DISTINCT * FROM nft_transactions)
WHERE account_id_seller IS NOT NULL
GROUP BY ALL
