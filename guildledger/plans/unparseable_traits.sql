-- Catalogue rows whose metadata text is not a JSON object.
SELECT seq, token_id, serial_number, metadata
FROM traits
WHERE NOT CASE WHEN coalesce(json_valid(metadata), false) THEN json_type(metadata) = 'OBJECT'
               ELSE false END
