-- Unbroken periods in which a wallet earns a role: its holdings are counted anew at every
-- instant at which they change.
WITH states AS (
    SELECT token_id, serial_number, changed_at, arg_max(coalesce(account_id, ''), seq) AS account_id,
           bool_or(account_id IS NOT NULL) AS any_holder
    FROM nft_holding_changes c
    WHERE seq = (SELECT max(seq) FROM nft_holding_changes d
                 WHERE d.token_id = c.token_id AND d.serial_number = c.serial_number AND d.changed_at = c.changed_at)
    GROUP BY ALL
),
spans AS (
    SELECT *, lead(changed_at, 1, TIMESTAMP '9999-01-01') OVER (
        PARTITION BY token_id, serial_number ORDER BY changed_at) AS ends
    FROM states
),
t AS (
    SELECT token_id, serial_number, arg_min(struct_pack(race, flag := is_zombie_spirit), seq) AS v
    FROM @parse_traits@
    WHERE token_id IN ('0.0.1480010', '0.0.1480377')
    GROUP BY ALL
),
held AS (
    SELECT account_id, changed_at AS begins, ends, v.race AS race, v.flag AS flag
    FROM spans JOIN t USING (token_id, serial_number)
    WHERE any_holder
),
instants AS (SELECT account_id, begins AS moment FROM held UNION SELECT account_id, ends FROM held),
rules(race, n, role) AS (VALUES
    (NULL, 1, 'Zombie/Spirit'), ('Mortal', 30, 'Hbarbarian GOD'),
    ('Mortal', 20, 'Hbarbarian Chieftain'), ('Mortal', 10, 'Hbarbarian Berserker'),
    ('Mortal', 1, 'Hbarbarian'), ('Gaian', 10, 'Gaian Treelord'),
    ('Runekin', 10, 'Runekin High Council'), ('Soulweaver', 10, 'Soulweaver Seer'),
    ('Zephyr', 10, 'Zephyr Ace'), ('ArchAngel', 3, 'ArchAngel Guardian')),
counted AS (
    SELECT i.account_id, moment, race, flag = 1 AS flagged, count(*) AS items
    FROM instants i JOIN held h ON h.account_id = i.account_id AND begins <= moment AND moment < ends
    GROUP BY ALL
),
due AS (
    SELECT account_id, moment, role
    FROM counted c JOIN rules r ON CASE WHEN r.race IS NULL THEN c.flagged ELSE c.race = r.race END
    GROUP BY account_id, moment, role, n
    HAVING sum(items) >= n
),
numbered AS (
    SELECT account_id, moment, row_number() OVER w AS place, lead(moment) OVER w AS following
    FROM instants WINDOW w AS (PARTITION BY account_id ORDER BY moment)
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY account_id, role ORDER BY place) AS run
    FROM due JOIN numbered USING (account_id, moment)
)
SELECT account_id, role, min(moment) AS held_from,
       nullif(max(following), TIMESTAMP '9999-01-01') AS held_until
FROM runs
GROUP BY account_id, role, run
