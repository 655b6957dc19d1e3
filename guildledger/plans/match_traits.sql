-- Held items of the role-bearing collections with the lowest-seq trait row.
WITH t AS (
    SELECT token_id, serial_number, race, is_zombie_spirit,
           row_number() OVER (PARTITION BY token_id, serial_number ORDER BY seq) AS rn
    FROM @parse_traits@
)
SELECT h.account_id, h.token_id, h.serial_number, t.race, t.is_zombie_spirit
FROM @current_holdings@ h JOIN t USING (token_id, serial_number)
WHERE t.rn = 1 AND h.token_id IN ('0.0.1480010', '0.0.1480377')
