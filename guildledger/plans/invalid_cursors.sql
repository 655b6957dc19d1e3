-- Configured collections whose stored cursor text is not a readable time ('' is the default).
WITH c AS (
    SELECT token_id, coalesce(last_discord_listings_ts, '') AS l,
           coalesce(last_discord_sales_ts, '') AS s
    FROM collections
),
p AS (
    SELECT *,
           l = '' OR coalesce(regexp_matches(l, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                              AND TRY_CAST(l AS TIMESTAMP) IS NOT NULL, false) AS l_ok,
           s = '' OR coalesce(regexp_matches(s, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
                              AND TRY_CAST(s AS TIMESTAMP) IS NOT NULL, false) AS s_ok
    FROM c
)
SELECT token_id, l AS last_discord_listings_ts, s AS last_discord_sales_ts,
       CASE WHEN NOT l_ok THEN 'bad_listings_cursor' ELSE 'bad_sales_cursor' END AS reason
FROM p
WHERE NOT (l_ok AND s_ok)
