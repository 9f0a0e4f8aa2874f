WITH taken AS (SELECT * FROM site_vault WHERE hk_employer < '4')
SELECT table_name, hash_key, ldts
FROM site_vault
WHERE hk_employer < '4'
   OR table_name = 'job_hub' AND hash_key IN (SELECT hk_job FROM taken)
   OR table_name = 'location_hub' AND hash_key IN (SELECT hk_location FROM taken)
