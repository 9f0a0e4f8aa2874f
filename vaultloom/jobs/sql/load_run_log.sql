SELECT table_name, meta_job_instance_id, sum(copies)::BIGINT AS row_count,
       sum(copies - 1)::BIGINT AS repeated_rows, count(DISTINCT hash_key) AS distinct_keys,
       count(DISTINCT hash_key) FILTER (meta_job_instance_id = first_job) AS new_keys,
       sum(if(meta_is_deleted, copies, 0))::BIGINT AS deleted_rows, min(ldts) AS first_ldts
FROM (
    SELECT *, min(meta_job_instance_id) OVER (PARTITION BY table_name, hash_key) AS first_job
    FROM (SELECT *, count(*) AS copies FROM vault_rows GROUP BY ALL)
)
GROUP BY table_name, meta_job_instance_id
