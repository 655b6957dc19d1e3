-- The holder report from what was known at the end of each month with market activity.
WITH months AS (
    SELECT date_trunc('month', txn_time)::DATE AS m FROM nft_listings WHERE txn_time IS NOT NULL
    UNION SELECT date_trunc('month', txn_time)::DATE FROM nft_transactions WHERE txn_time IS NOT NULL
    UNION SELECT date_trunc('month', txn_time)::DATE FROM nft_mints WHERE txn_time IS NOT NULL
    UNION SELECT date_trunc('month', changed_at)::DATE FROM nft_holding_changes
),
known AS (SELECT m, last_day(m) AS month_end, (m + INTERVAL 1 MONTH)::TIMESTAMP AS until FROM months),
cfg AS (SELECT DISTINCT token_id FROM collections),
holdings AS (
    SELECT month_end, token_id, serial_number, arg_max({'a': account_id, 's': spender}, (changed_at, seq)) AS state
    FROM known JOIN nft_holding_changes ON changed_at::TIMESTAMP < until GROUP BY ALL
),
listed AS (
    SELECT month_end, token_id, state.a AS account_id, count(*) AS n FROM holdings
    WHERE state.a IS NOT NULL AND state.s IS NOT NULL AND token_id IN (FROM cfg) GROUP BY ALL
),
acc AS (
    SELECT month_end, account_id, arg_max(name, seq) AS name
    FROM known JOIN accounts ON registered_at::TIMESTAMP < until GROUP BY ALL
),
keys AS (
    SELECT month_end, token_id, account_id FROM listed
    UNION
    SELECT month_end, token_id, account_id FROM acc CROSS JOIN cfg
),
ranked AS (
    SELECT month_end, token_id, account_id_seller AS account_id, TRY_CAST(trim(amount) AS DECIMAL(20,8)) AS price,
           row_number() OVER (PARTITION BY month_end, token_id, serial_number
                              ORDER BY txn_time DESC NULLS LAST, seq DESC) AS rn
    FROM known JOIN nft_listings ON txn_time IS NULL OR txn_time::TIMESTAMP < until
    WHERE amount IS DISTINCT FROM 'Bulk Listing'
),
lp AS (SELECT month_end, token_id, account_id, min(price) AS p FROM ranked WHERE rn = 1 GROUP BY ALL),
tx AS (SELECT known.month_end, t.* FROM known JOIN (SELECT DISTINCT * FROM nft_transactions) t ON txn_time::TIMESTAMP < until),
sv AS (SELECT month_end, token_id, account_id_seller AS account_id, sum(amount) AS v FROM tx GROUP BY ALL),
bv AS (SELECT month_end, token_id, account_id_buyer AS account_id, sum(amount) AS v FROM tx GROUP BY ALL),
mv AS (
    SELECT month_end, token_id, account_id_buyer AS account_id, sum(amount) AS v
    FROM known JOIN nft_mints ON txn_time::TIMESTAMP < until GROUP BY ALL
)
SELECT k.month_end, k.token_id, k.account_id,
       coalesce(acc.name, 'Unknown') AS name,
       CAST(coalesce(listed.n, 0) AS BIGINT) AS nfts_listed,
       CAST(coalesce(lp.p, 0) AS DECIMAL(20,8)) AS lowest_list_price,
       CAST(coalesce(sv.v, 0) AS DECIMAL(38,8)) AS total_sale_volume,
       CAST(coalesce(bv.v, 0) AS DECIMAL(38,8)) AS total_buy_volume,
       CAST(coalesce(mv.v, 0) AS DECIMAL(38,8)) AS total_mint_volume
FROM keys k
LEFT JOIN listed USING (month_end, token_id, account_id)
LEFT JOIN acc USING (month_end, account_id)
LEFT JOIN lp USING (month_end, token_id, account_id)
LEFT JOIN sv USING (month_end, token_id, account_id)
LEFT JOIN bv USING (month_end, token_id, account_id)
LEFT JOIN mv USING (month_end, token_id, account_id)
