SELECT hub AS table_name, hub_key AS hash_key, min(detail) AS business_key, min(ldts) AS ldts,
       'repair' AS rsrc, false AS meta_is_deleted, 1704067200::BIGINT AS meta_job_instance_id
FROM (
    SELECT 'movie_hub' AS hub, hk_movie AS hub_key, ldts FROM vault_rows WHERE table_name NOT LIKE '%hub'
    UNION ALL
    SELECT other_hub, other_key, ldts FROM vault_rows WHERE table_name LIKE '%link'
)
ANTI JOIN hub_names USING (hub, hub_key)
LEFT JOIN (SELECT DISTINCT table_name AS hub, hash_key AS hub_key, detail FROM movie_targets) USING (hub, hub_key)
GROUP BY hub, hub_key
