-- The card posted for each outbox row: title, image and ordered fields.
WITH o AS (SELECT * FROM @market_outbox@),
f AS (
    SELECT o.*,
           {'name': 'Seller', 'value': account_id_seller} AS seller,
           {'name': 'Market', 'value': '[' || coalesce(market_name, '') || '](' || market_link || ')'}
               AS mkt,
           {'name': 'Transaction Time',
            'value': strftime(txn_time AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || ' UTC'} AS tt
    FROM o
)
SELECT delivery_pos,
       CASE WHEN feed = 'Sale' THEN 'New Sale!'
            WHEN txn_type = 'Updated Price' THEN 'Updated Listing Price!'
            ELSE 'New Listing!' END || chr(10) || name || ' #' || serial_number AS title,
       image_url,
       CASE WHEN feed = 'Sale' THEN
                [{'name': 'Amount', 'value': CAST(sale_amount AS VARCHAR) || 'h'}, seller,
                 {'name': 'Buyer', 'value': account_id_buyer}, mkt, tt]
            WHEN txn_type = 'Updated Price' THEN
                [{'name': 'New Amount', 'value': amount || 'ℏ'},
                 {'name': 'Old Amount',
                  'value': CAST(CAST(round_even(old_amount, 0) AS BIGINT) AS VARCHAR) || 'ℏ'},
                 seller, mkt, tt]
            ELSE [{'name': 'Amount', 'value': amount || 'h'}, seller, mkt, tt] END AS fields
FROM f
