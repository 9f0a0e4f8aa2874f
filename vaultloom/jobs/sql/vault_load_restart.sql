SELECT table_name, hash_key,
       CASE WHEN table_name = 'review_sat' THEN arg_max(detail, row_id) END AS hdiff,
       run.ldts, meta_job_instance_id
FROM review_targets JOIN run_values run ON rsrc = 'reviews'
WHERE NOT from_csv
GROUP BY table_name, hash_key, run.ldts, meta_job_instance_id
