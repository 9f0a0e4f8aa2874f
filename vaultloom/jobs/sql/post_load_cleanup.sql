SELECT table_name, hash_key, detail, ldts, rsrc, meta_is_deleted, meta_job_instance_id
FROM vault_rows
WHERE table_name <> 'movie_sat'
QUALIFY row_number() OVER (
    PARTITION BY table_name, hash_key, hk_movie, other_key
    ORDER BY ldts, detail NULLS FIRST, rsrc, meta_is_deleted, meta_job_instance_id) = 1
UNION ALL
SELECT 'movie_sat', hk_movie, hdiff, ldts, rsrc, meta_is_deleted, meta_job_instance_id
FROM satellite_versions
QUALIFY hdiff || meta_is_deleted IS DISTINCT FROM
    lag(hdiff || meta_is_deleted) OVER (PARTITION BY hk_movie ORDER BY ldts)
