-- Both feeds as one delivery queue: listings first, then collection order, then feed order.
WITH u AS (
    SELECT 'Listing' AS feed, 0 AS fo, token_id, feed_pos, serial_number, txn_time, txn_type,
           account_id_seller, CAST(NULL AS VARCHAR) AS account_id_buyer, market_name, amount,
           old_amount, CAST(NULL AS BIGINT) AS sale_amount, market_link, image_url, name
    FROM @listing_feed@
    UNION ALL
    SELECT 'Sale', 1, token_id, feed_pos, serial_number, txn_time, NULL, account_id_seller,
           account_id_buyer, market_name, NULL, NULL, amount, market_link, image_url, name
    FROM @sales_feed@
)
SELECT CAST(row_number() OVER (ORDER BY u.fo, c.pos, u.token_id, u.feed_pos) AS BIGINT)
           AS delivery_pos,
       feed, u.token_id, serial_number, txn_time, txn_type, account_id_seller, account_id_buyer,
       market_name, amount, CAST(old_amount AS DECIMAL(20,8)) AS old_amount, sale_amount,
       market_link, image_url, u.name
FROM u JOIN collections c USING (token_id)
