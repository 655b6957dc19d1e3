-- Typed race and zombie-or-spirit flag per catalogue row, with defaults for absent keys.
SELECT seq, token_id, serial_number,
       CASE WHEN json_type(metadata) IS DISTINCT FROM 'OBJECT' THEN NULL
            WHEN json_type(metadata, '$.race') IS NULL THEN 'Mortal'
            ELSE metadata ->> '$.race' END AS race,
       CAST(CASE WHEN json_type(metadata) IS DISTINCT FROM 'OBJECT' THEN NULL
            WHEN json_type(metadata, '$.isZombieSpirit') IS NULL THEN 0
            WHEN json_type(metadata, '$.isZombieSpirit') = 'NULL' THEN NULL
            WHEN json_type(metadata, '$.isZombieSpirit') = 'BOOLEAN'
                THEN CASE WHEN metadata ->> '$.isZombieSpirit' = 'true' THEN 1 ELSE 0 END
            ELSE CAST(TRY_CAST(metadata ->> '$.isZombieSpirit' AS DOUBLE) AS INTEGER) END
            AS INTEGER) AS is_zombie_spirit
FROM traits
