-- Lowest price per collection and seller among items' newest non-bulk listings.
SELECT token_id, account_id_seller, CAST(min(price) AS DECIMAL(20,8)) AS lowest_price,
       count(*) AS items
FROM @latest_priced_listing@
WHERE account_id_seller IS NOT NULL
GROUP BY ALL
