-- Per wallet: matched items per race and zombie-or-spirit items.
SELECT account_id,
       count(*) FILTER (WHERE race = 'Mortal') AS mortal,
       count(*) FILTER (WHERE race = 'Gaian') AS gaian,
       count(*) FILTER (WHERE race = 'Runekin') AS runekin,
       count(*) FILTER (WHERE race = 'Soulweaver') AS soulweaver,
       count(*) FILTER (WHERE race = 'Zephyr') AS zephyr,
       count(*) FILTER (WHERE race = 'ArchAngel') AS archangel,
       count(*) FILTER (WHERE is_zombie_spirit = 1) AS zombie_spirit
FROM @match_traits@
GROUP BY account_id
