WITH taken AS (
    SELECT * FROM vault_rows WHERE hk_movie[1] IN ('0', '1', '2', '3')
)
SELECT table_name, hash_key, hk_movie, ldts FROM taken
UNION ALL
SELECT table_name, hash_key, hk_movie, ldts
FROM vault_rows hub
SEMI JOIN taken ON taken.other_hub = hub.table_name AND taken.other_key = hub.hash_key
