-- Admin report requests (slash and text) answered with the top holders.
WITH slash AS (
    SELECT DISTINCT interaction_id AS request_id, 'slash' AS source,
           list_filter(options, lambda o: o.name = 'collection')[1].value AS token_id, 10 AS k
    FROM interactions
    WHERE command = 'nftslisted' AND channel_id = 1119000000000000002
),
txt AS (
    SELECT DISTINCT message_id AS request_id, 'text' AS source,
           CASE WHEN starts_with(lower(content), '!adlist') THEN '0.0.1480377'
                WHEN starts_with(lower(content), '!cfplist') THEN '0.0.1480010' END AS token_id,
           15 AS k
    FROM chat_messages
    WHERE channel_id = 1119000000000000002
),
req AS (SELECT * FROM slash UNION ALL SELECT * FROM txt WHERE token_id IS NOT NULL),
top AS (
    SELECT *, row_number() OVER (PARTITION BY token_id
                                 ORDER BY nfts_listed DESC, account_id ASC) AS rank
    FROM @holder_report@
)
SELECT r.request_id, r.source, r.token_id, CAST(t.rank AS INTEGER) AS rank,
       t.account_id, t.name, t.nfts_listed
FROM req r JOIN top t ON t.token_id = r.token_id AND t.rank <= r.k
