-- The audit values of the fixed run, once for each source.
SELECT TIMESTAMP '2024-01-01' AS ldts, unnest(['movies', 'reviews', 'addresses']) AS rsrc,
       false AS meta_is_deleted, 1704067200::BIGINT AS meta_job_instance_id
