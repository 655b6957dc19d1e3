-- Accepted contest entries only.
SELECT interaction_id, wallet_id, user_name AS name, serial_number
FROM @enforce_entry_quota@ WHERE accepted
