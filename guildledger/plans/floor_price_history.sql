-- Listed items and lowest price at the end of each day on which a collection's market moved.
WITH days AS (
    SELECT token_id, CAST(changed_at AS DATE) AS day FROM nft_holding_changes
    UNION
    SELECT token_id, CAST(txn_time AS DATE) FROM nft_listings WHERE txn_time IS NOT NULL
),
states AS (
    SELECT d.token_id, d.day, c.serial_number,
           arg_max({'a': c.account_id, 's': c.spender}, (c.changed_at, c.seq)) AS state
    FROM days d JOIN nft_holding_changes c ON c.token_id = d.token_id AND CAST(c.changed_at AS DATE) <= d.day
    GROUP BY ALL
),
prices AS (
    SELECT d.token_id, d.day, l.serial_number,
           arg_max({'a': l.account_id_seller, 'p': l.price}, (l.txn_time, l.seq)) AS listing
    FROM days d JOIN @clean_listings@ l ON l.token_id = d.token_id AND CAST(l.txn_time AS DATE) <= d.day
    WHERE NOT l.is_bulk
    GROUP BY ALL
),
listed AS (
    SELECT s.token_id, s.day, CASE WHEN p.listing.a = s.state.a THEN p.listing.p END AS price
    FROM states s LEFT JOIN prices p USING (token_id, day, serial_number)
    WHERE s.state.a IS NOT NULL AND s.state.s IS NOT NULL
)
SELECT d.token_id, d.day, count(l.token_id) AS listed, count(l.price) AS priced, min(l.price) AS floor_price
FROM days d LEFT JOIN listed l USING (token_id, day)
GROUP BY d.token_id, d.day
