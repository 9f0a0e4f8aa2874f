SELECT hk_movie, movie_name, ldts, rsrc, meta_is_deleted, meta_job_instance_id
FROM vault_rows
WHERE table_name = 'movie_hub'
UNION ALL
SELECT hash_key, detail, added.ldts, rsrc, meta_is_deleted, meta_job_instance_id
FROM movie_inserts added JOIN run_values ON rsrc = 'movies'
WHERE table_name = 'movie_hub'
