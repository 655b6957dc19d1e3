-- Registration wallet ids checked against the ledger id format (any Unicode digits).
WITH r AS (
    SELECT DISTINCT interaction_id,
           list_filter(options, lambda o: o.name = 'account_id')[1].value AS account_id
    FROM interactions WHERE command = 'assignrole'
)
SELECT interaction_id, account_id,
       coalesce(regexp_matches(account_id, '^0\.0\.\p{Nd}{5,}'), false) AS valid,
       coalesce(regexp_matches(account_id, '^0\.0\.\p{Nd}{5,}$'), false) AS strict_valid
FROM r
