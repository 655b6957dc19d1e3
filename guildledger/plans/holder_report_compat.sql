-- Holder report with the original tool's counting: idle registered accounts
-- count one listed item, volumes are multiplied by the count, and collections
-- with a bulk listing compare prices as text.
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
    SELECT token_id, account_id_seller, amount,
           TRY_CAST(trim(amount) AS DECIMAL(20,8)) AS price,
           row_number() OVER (PARTITION BY token_id, serial_number
                              ORDER BY txn_time DESC NULLS LAST, seq DESC) AS rn
    FROM nft_listings
    WHERE amount IS DISTINCT FROM 'Bulk Listing'
),
lp AS (
    SELECT token_id, account_id_seller AS account_id, min(price) AS p, min(trim(amount)) AS t
    FROM ranked WHERE rn = 1 AND account_id_seller IS NOT NULL
    GROUP BY ALL
),
bulk AS (SELECT DISTINCT token_id FROM nft_listings WHERE amount = 'Bulk Listing'),
tx AS (SELECT DISTINCT * FROM nft_transactions),
sv AS (SELECT token_id, account_id_seller AS account_id, sum(amount) AS v FROM tx
       WHERE account_id_seller IS NOT NULL GROUP BY ALL),
bv AS (SELECT token_id, account_id_buyer AS account_id, sum(amount) AS v FROM tx
       WHERE account_id_buyer IS NOT NULL GROUP BY ALL),
mv AS (SELECT token_id, account_id_buyer AS account_id, sum(amount) AS v FROM nft_mints
       WHERE account_id_buyer IS NOT NULL GROUP BY ALL),
joined AS (
    SELECT k.token_id, k.account_id, acc.name,
           CASE WHEN coalesce(listed.n, 0) > 0 THEN listed.n ELSE 1 END AS n,
           CASE WHEN bulk.token_id IS NOT NULL THEN coalesce(TRY_CAST(lp.t AS DECIMAL(20,8)), 0)
                ELSE coalesce(lp.p, 0) END AS price,
           coalesce(sv.v, 0) AS sv, coalesce(bv.v, 0) AS bv, coalesce(mv.v, 0) AS mv
    FROM keys k
    LEFT JOIN listed USING (token_id, account_id)
    LEFT JOIN acc USING (account_id)
    LEFT JOIN lp USING (token_id, account_id)
    LEFT JOIN bulk ON bulk.token_id = k.token_id
    LEFT JOIN sv USING (token_id, account_id)
    LEFT JOIN bv USING (token_id, account_id)
    LEFT JOIN mv USING (token_id, account_id)
)
SELECT token_id, account_id, coalesce(name, 'Unknown') AS name,
       CAST(n AS BIGINT) AS nfts_listed,
       CAST(price AS DECIMAL(20,8)) AS lowest_list_price,
       CAST(sv * n AS DECIMAL(38,8)) AS total_sale_volume,
       CAST(bv * n AS DECIMAL(38,8)) AS total_buy_volume,
       CAST(mv * n AS DECIMAL(38,8)) AS total_mint_volume
FROM joined
