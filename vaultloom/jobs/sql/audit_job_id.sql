SELECT row_id, meta_job_instance_id FROM review_feed JOIN run_values ON rsrc = 'reviews'
