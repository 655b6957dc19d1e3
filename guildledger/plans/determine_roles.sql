-- Roles per wallet under the ten threshold rules; every satisfied rule fires.
WITH rules(metric, n, role) AS (VALUES
    ('zombie_spirit', 1, 'Zombie/Spirit'), ('mortal', 30, 'Hbarbarian GOD'),
    ('mortal', 20, 'Hbarbarian Chieftain'), ('mortal', 10, 'Hbarbarian Berserker'),
    ('mortal', 1, 'Hbarbarian'), ('gaian', 10, 'Gaian Treelord'),
    ('runekin', 10, 'Runekin High Council'), ('soulweaver', 10, 'Soulweaver Seer'),
    ('zephyr', 10, 'Zephyr Ace'), ('archangel', 3, 'ArchAngel Guardian')),
long AS (UNPIVOT @trait_counts@ ON mortal, gaian, runekin, soulweaver, zephyr, archangel,
         zombie_spirit INTO NAME metric VALUE cnt)
SELECT account_id, role FROM long JOIN rules USING (metric) WHERE cnt >= n
