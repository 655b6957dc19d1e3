-- The ten accounts with most items listed per collection, ties by account id.
SELECT token_id, CAST(rank AS INTEGER) AS rank, account_id, name, nfts_listed,
       lowest_list_price, total_sale_volume, total_buy_volume, total_mint_volume
FROM (
    SELECT *, row_number() OVER (PARTITION BY token_id
                                 ORDER BY nfts_listed DESC, account_id ASC) AS rank
    FROM @holder_report@
)
WHERE rank <= 10
