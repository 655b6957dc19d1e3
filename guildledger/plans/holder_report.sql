-- Holder report: per configured collection and account, listed items, lowest
-- current list price and sale, buy and mint volume, with the registered name.
WITH cfg AS (SELECT DISTINCT token_id FROM collections),
listed AS (
    SELECT token_id, account_id, count(DISTINCT serial_number) AS n
    FROM nft_holdings
    WHERE spender IS NOT NULL AND account_id IS NOT NULL
      AND token_id IN (SELECT token_id FROM cfg)
    GROUP BY token_id, account_id
),
acc AS (SELECT account_id, arg_max(name, seq) AS name FROM accounts GROUP BY account_id),
keys AS (
    SELECT token_id, account_id FROM listed
    UNION
    SELECT cfg.token_id, acc.account_id FROM cfg CROSS JOIN acc
),
ranked AS (
    SELECT token_id, account_id_seller,
           TRY_CAST(trim(amount) AS DECIMAL(20,8)) AS price,
           row_number() OVER (PARTITION BY token_id, serial_number
                              ORDER BY txn_time DESC NULLS LAST, seq DESC) AS rn
    FROM nft_listings
    WHERE amount IS DISTINCT FROM 'Bulk Listing'
),
lp AS (
    SELECT token_id, account_id_seller AS account_id, min(price) AS p
    FROM ranked WHERE rn = 1 AND account_id_seller IS NOT NULL
    GROUP BY ALL
),
tx AS (SELECT DISTINCT * FROM nft_transactions),
sv AS (SELECT token_id, account_id_seller AS account_id, sum(amount) AS v FROM tx
       WHERE account_id_seller IS NOT NULL GROUP BY ALL),
bv AS (SELECT token_id, account_id_buyer AS account_id, sum(amount) AS v FROM tx
       WHERE account_id_buyer IS NOT NULL GROUP BY ALL),
mv AS (SELECT token_id, account_id_buyer AS account_id, sum(amount) AS v FROM nft_mints
       WHERE account_id_buyer IS NOT NULL GROUP BY ALL)
SELECT k.token_id, k.account_id,
       coalesce(acc.name, 'Unknown') AS name,
       CAST(coalesce(listed.n, 0) AS BIGINT) AS nfts_listed,
       CAST(coalesce(lp.p, 0) AS DECIMAL(20,8)) AS lowest_list_price,
       CAST(coalesce(sv.v, 0) AS DECIMAL(38,8)) AS total_sale_volume,
       CAST(coalesce(bv.v, 0) AS DECIMAL(38,8)) AS total_buy_volume,
       CAST(coalesce(mv.v, 0) AS DECIMAL(38,8)) AS total_mint_volume
FROM keys k
LEFT JOIN listed USING (token_id, account_id)
LEFT JOIN acc USING (account_id)
LEFT JOIN lp USING (token_id, account_id)
LEFT JOIN sv USING (token_id, account_id)
LEFT JOIN bv USING (token_id, account_id)
LEFT JOIN mv USING (token_id, account_id)
