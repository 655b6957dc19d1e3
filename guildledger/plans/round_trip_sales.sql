-- Each sale back to an account that sold the item earlier in the same chain, with the latest such sale.
WITH s AS (
    SELECT *, row_number() OVER w AS n,
           CASE WHEN lag(account_id_buyer) OVER w = account_id_seller THEN 0 ELSE 1 END AS broken
    FROM @clean_transactions@ WINDOW w AS (PARTITION BY token_id, serial_number ORDER BY txn_time, seq)
),
c AS (SELECT *, sum(broken) OVER (PARTITION BY token_id, serial_number ORDER BY n) AS chain FROM s),
trip AS (
    SELECT b.seq, b.token_id, b.serial_number, b.account_id_buyer AS account_id, a.seq AS opening_seq,
           a.txn_time AS opened_at, b.txn_time AS closed_at, a.n AS first, b.n AS last, b.chain
    FROM c b JOIN c a ON a.token_id = b.token_id AND a.serial_number = b.serial_number AND a.chain = b.chain
                     AND a.n <= b.n AND a.account_id_seller = b.account_id_buyer
    QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY a.n DESC) = 1
)
SELECT t.seq, t.token_id, t.serial_number, t.account_id, t.opening_seq, t.opened_at, t.closed_at,
       count(*) AS sales, sum(x.amount)::DECIMAL(38, 8) AS volume
FROM trip t JOIN c x ON x.token_id = t.token_id AND x.serial_number = t.serial_number AND x.n BETWEEN t.first AND t.last
GROUP BY ALL
