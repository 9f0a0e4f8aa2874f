SELECT row_id, person_name, address, run.ldts, '2024-01-01 00:00:00.000000' AS ldts_text,
       rsrc AS record_source, meta_is_deleted AS deleted_flag, meta_job_instance_id AS job_id
FROM address_feed JOIN run_values run ON rsrc = 'addresses'
